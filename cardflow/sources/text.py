"""Token counts as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.columns import python_quoted


def text_sink(counts: DataFrame, out_dir: str, run_id: str | None = None,
              word: str = "word", count: str = "count") -> str:
    """Write token counts as text lines ``('word', count)`` under ``out_dir/run_id``, each a
    pair in Python notation, so that any token can be read back.

    ``run_id`` defaults to the Spark application id, so each run gets its own folder.
    Returns the folder written. The path is resolved by Hadoop, so a path without a
    scheme lands on the cluster's default filesystem.
    """
    if run_id is None:
        run_id = counts.sparkSession.sparkContext.applicationId
    target = f"{out_dir.rstrip('/')}/{run_id}"
    (
        counts.select(F.format_string("(%s, %d)", python_quoted(word), F.col(count)).alias("value"))
        .write.mode("errorifexists")
        .text(target)
    )
    return target
