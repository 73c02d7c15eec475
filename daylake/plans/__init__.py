"""Predefined plans that run each job and report against a directory of exported tables.

A plan takes ``(spark, data_dir)``, and sometimes options such as a day/month/year run date, and
returns a DataFrame. Plans that write use a new directory under ``spark.checkpoint.dir`` and return
the output read back from it, so they dry-run a job on real data without touching a live table,
bucket or API. :mod:`daylake.plans.inputs` lists the tables. Each module has a companion ``_sql``
module with DuckDB reference queries for validating the results under the default options.
"""
