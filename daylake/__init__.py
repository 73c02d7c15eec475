"""Daily data lake loads on PySpark: extract, land, load, backfill and monitor runs."""

__version__ = "0.1.0"
