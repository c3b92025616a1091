"""Named queries that run the library's jobs and operators on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new directory
under ``spark.checkpoint.dir``. Each ``<topic>_sql`` module provides DuckDB reference SQL for the queries in
``<topic>`` that can be expressed in SQL, and the tests compare the query results against it.
"""
