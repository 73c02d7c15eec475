"""Helpers that run in the executors' Python workers, processing one file or URL at a time.

This package imports nothing from the rest of the library and is pickled by value with each task,
so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
