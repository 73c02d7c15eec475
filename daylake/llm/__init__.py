"""Operators that turn a table of documents into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with the
tasks, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
