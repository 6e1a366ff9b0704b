"""Parquet scans with declared schemas.

A dataset folder holds one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when one is given.

    With a schema, files that lack a column give nulls instead of silently dropping
    the column from the whole read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its declared schema."""
    return parquet_scan(spark, table_path(root, name), schemas.TABLES.get(name))
