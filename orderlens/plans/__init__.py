"""Built-in jobs that run on a directory of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a temporary directory under ``spark.checkpoint.dir``. The
``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
