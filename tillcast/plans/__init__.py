"""End-to-end jobs over a folder of Parquet tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas and returns a DataFrame. Jobs that
must leave results behind (tables, models, metrics) write them below the
session's shared checkpoint folder and return what they wrote.

Reference SQL constants (``*_SQL``) state the same results for DuckDB over
views named after the tables; the tests compare each job with its SQL.
"""
