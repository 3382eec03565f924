"""Predefined queries that run every job and operator against a data directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. The data directory is never modified: a query that
loads data writes to a new target in the shared scratch directory and returns what it reads back.
Each module has a companion `<module>_sql.py` with equivalent reference SQL that the tests compare against.
"""
