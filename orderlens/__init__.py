"""Audit, clean and summarize sales orders with PySpark.

``orderlens.plans`` contains the jobs that run on a folder of tables. The other packages provide
the underlying DataFrame functions, which also work with any other Spark source.
"""
