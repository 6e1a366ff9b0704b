"""Sources, sinks and the run helper shared by the streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow import schemas


def transaction_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Incoming transactions as a stream of the Parquet files landing in ``folder``
    (optionally only files matching ``file_glob``), with the declared schema.
    ``max_files`` caps the files per micro-batch."""
    reader = spark.readStream.schema(schemas.INCOMING)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Incoming transactions as a stream of one table's files.

    A table is a single Parquet file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return transaction_stream(spark, path.toString())
    return transaction_stream(spark, root, path.getName())


def run_to_end(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; the checkpoint records progress."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def file_sink(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the stream to Parquet files; exactly once together with the checkpoint."""
    return run_to_end(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def batch_sink(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch and its id to ``handler``."""
    return run_to_end(stream.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>``, replacing any earlier
    attempt of the same micro-batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All micro-batch outputs under ``path`` with their ``batch_id``; None before the
    first micro-batch has written."""
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replay_arrivals(rows: DataFrame, landing: str, run: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Deliver stored transactions again, one day of arrival at a time.

    Each day's rows land in the folder ``landing``; then ``run`` takes the stream over that
    folder and goes on from its own checkpoint, as a daily job would. Rows without an
    arrival time come first. Returns what the last run returned."""
    spark = rows.sparkSession
    day = F.to_date("ingested_at")
    days = sorted((r[0] for r in rows.select(day).distinct().collect()), key=lambda d: (d is not None, d))
    result = None
    for arrived in days or [None]:
        rows.filter(day.eqNullSafe(F.lit(arrived).cast("date"))).write.mode("append").parquet(landing)
        result = run(transaction_stream(spark, landing))
    return result


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """From a log of updates with at most one row per key and micro-batch, the latest row of each
    key, without ``batch_id``."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, "_row.*")


def event_time(col: str = "TX_DATETIME"):
    """A zone-less timestamp as the TIMESTAMP type that watermarks require (the
    session time zone is UTC, so the instant keeps its wall-clock value)."""
    return F.col(col).cast("timestamp")
