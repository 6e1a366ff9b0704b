"""Queries and jobs over a dataset folder.

Each query function takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<table>.parquet``, and returns a DataFrame. Reference SQL constants beside
them state the same results for DuckDB over the same tables, registered as views.
"""
