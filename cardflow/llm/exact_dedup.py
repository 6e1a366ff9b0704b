"""Exact duplicates, combined in steps that no large group of copies can slow down.

Equal texts are first merged inside each scan task, then among the tasks of one salt, and at
last the winners of the salts are merged. Every step groups by the whole text, with its
digest in front only to tell texts apart quickly. At most one row per text and task moves,
however often the text occurs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``docs``, the row that stays of all those with an equal text.

    Texts are equal when identical after all ASCII white space is deleted; a null text is
    empty, and empty texts equal each other. Of equal texts the one with the most code points
    before that stays, then the smallest id; a row without an id comes last, and of repeated
    rows just one stays. Returns one row per input row: doc_id, keep_id, group_size, kept and
    digest. An empty table gives no rows; other columns are ignored. ``docs`` is read twice
    and must give its rows in the same order, as stored tables do.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("raw"), F.monotonically_increasing_id().alias("row"))
    # The upper bits of the row number are the scan task's.
    rows = rows.select("doc_id", "row", F.length("raw").alias("length"), F.regexp_replace("raw", WHITE_SPACE, "").alias("text"),
                       (F.shiftright("row", 33) % SALTS).alias("salt")).withColumn("digest", digest(F.col("text")))

    first = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    salted = rows.groupBy("digest", "text", "salt").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("size"))
    groups = salted.groupBy("digest", "text").agg(
        F.min("first").alias("first"), F.sum("size").alias("group_size"), F.collect_set("salt").alias("salts"))

    # Texts have been compared, so a second hash is enough to find a row's group again.
    check = F.xxhash64("text").alias("check")
    found = groups.select("digest", check, F.explode("salts").alias("salt"), "group_size",
                          F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    return rows.select("doc_id", "row", "digest", check, "salt").join(found, ["digest", "check", "salt"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
