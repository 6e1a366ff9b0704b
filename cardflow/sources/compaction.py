"""Merging of the small files that repeated appends leave in a partitioned Parquet table.

A partition is rewritten in two steps, so that a run may stop at any moment. Its rows are
first copied to a hidden folder of the table; only when that copy is complete does Spark
overwrite the partition from it. The next run finds a copy whose second step did not end
and puts back what is missing. One writer at a time may work on a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.session import checkpointed, delete_made_here, hadoop_path, unsorted_writes
from cardflow.sources.tables import parquet_scan

FILE_BYTES = 128 << 20
#: Merged files carry this name in front. Partitions that hold nothing else are left alone.
MERGED = "merged"
COPIES = "_copies"
#: A list of at most this many files is sent to all tasks (about 100 bytes a file).
SENT_FILES = 100_000


def data_files(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """The table's data files as (partition, file, bytes). Reads the listing, not the files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.select(partition, F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes"))


def _loose_files(spark: SparkSession, path: str, partition: str, file_bytes: int) -> DataFrame:
    """Files of the partitions to merge, each with the number of the merged file it goes to."""
    whole = Window.partitionBy(partition)
    before = whole.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (data_files(spark, path, partition)
             .withColumn("loose", F.max(~F.col("file").startswith(MERGED)).over(whole) & (F.count("file").over(whole) > 1))
             .filter("loose").withColumn("part", F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / file_bytes)))
    # The listing is small, so one task may number the merged files.
    return files.select(partition, "file", (F.dense_rank().over(Window.orderBy(partition, "part")) - 1).alias("_piece"))


def _same(left: str, right: str, *keys: str):
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


def copy_small_files(spark: SparkSession, path: str, partition: str, schema: StructType | None = None,
                     file_bytes: int = FILE_BYTES) -> str | None:
    """First step: copy the rows of partitions with loose files. Returns the copy's folder, or
    nothing if all partitions are merged."""
    plan = checkpointed(_loose_files(spark, path, partition, file_bytes))
    files = plan.count()
    if not files:
        return None
    if files <= SENT_FILES:
        # Spark takes the list to be as large as the files in it and would shuffle all rows to join it.
        plan = F.broadcast(plan)
    rows = parquet_scan(spark, path, schema)
    named = rows.select("*", F.col("_metadata.file_name").alias("file"))
    copy = f"{path}/{COPIES}/{uuid.uuid4().hex}"
    (named.alias("r").join(plan.alias("p"), _same("r", "p", partition, "file"))
     .select("r.*", "_piece").write.parquet(f"{copy}/rows"))
    return copy


def replace_small_files(rows: DataFrame, path: str, partition: str) -> None:
    """Second step: overwrite exactly the partitions of ``rows``, one file per piece.

    A task gets one piece, and so the rows of one partition, which need no sort."""
    pieces = rows.agg(F.max("_piece")).first()[0]
    if pieces is None:
        return
    with unsorted_writes(rows.sparkSession):
        (rows.repartitionById(pieces + 1, F.col("_piece").cast("int")).drop("_piece", "file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("mapreduce.output.basename", MERGED)
         .partitionBy(partition).parquet(path))


def _lost(spark: SparkSession, copy: str, path: str, partition: str, schema: StructType | None) -> DataFrame:
    """What partitions must hold that a stopped run has begun to replace: the copied rows, and
    those of files that came later."""
    rows = spark.read.parquet(f"{copy}/rows")
    known = rows.select(partition, "file").distinct()
    gone = known.alias("k").join(data_files(spark, path, partition).alias("f"), _same("k", "f", partition, "file"), "left_anti")
    first = rows.groupBy(partition).agg(F.min("_piece").alias("first"))
    begun = checkpointed(first.alias("b").join(gone.alias("g"), _same("b", "g", partition), "left_semi"))
    later = (parquet_scan(spark, path, schema).select("*", F.col("_metadata.file_name").alias("file"))
             .filter(~F.col("file").startswith(MERGED)).alias("r")
             .join(known.alias("k"), _same("r", "k", partition, "file"), "left_anti"))
    wanted = rows.unionByName(later, allowMissingColumns=True).alias("r").join(begun.alias("b"), _same("r", "b", partition))
    return checkpointed(wanted.select("r.*", "first").withColumn("_piece", F.coalesce("_piece", "first")).drop("first"))


def finish_stopped_runs(spark: SparkSession, path: str, partition: str, schema: StructType | None = None) -> None:
    """Complete every replacement that an earlier run began. Copies of other runs are not deleted."""
    fs, _ = hadoop_path(spark, path)
    complete = fs.globStatus(hadoop_path(spark, f"{path}/{COPIES}/*/rows/_SUCCESS")[1]) or []
    for status in complete:
        copy = status.getPath().getParent().getParent().toString()
        if not fs.exists(hadoop_path(spark, f"{copy}/done/_SUCCESS")[1]):
            replace_small_files(_lost(spark, copy, path, partition, schema), path, partition)
            spark.range(0).write.mode("overwrite").parquet(f"{copy}/done")


def merge_small_files(spark: SparkSession, path: str, partition: str, schema: StructType | None = None,
                      file_bytes: int = FILE_BYTES) -> None:
    """Rewrite partitions so that each lies in one file, or in several of about ``file_bytes``.

    No row is changed, lost or repeated, even if a run is stopped: running again completes it.
    A partition is rewritten whole, and only if it holds several files of which at least one
    has not been merged, so a second run leaves all files as they are.
    """
    finish_stopped_runs(spark, path, partition, schema)
    copy = copy_small_files(spark, path, partition, schema, file_bytes)
    if copy:
        replace_small_files(spark.read.parquet(f"{copy}/rows"), path, partition)
        delete_made_here(spark, copy)
