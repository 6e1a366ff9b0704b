"""Text jobs: tokens of memo lines and case-sensitive word counts.

Lines are split at every single space, so two adjacent spaces, a leading or trailing
space and an empty line give the empty token ''. Case, punctuation, tabs and Unicode
form are kept. Counting is a grouped count with partial aggregation, so a token that
makes up a large share of all tokens is combined map-side and never piles up in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.columns import split_tokens
from cardflow.operators.aggregates import word_count
from cardflow.sources.tables import read_table
from cardflow.sources.text import text_sink


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each memo line with its 0-based position."""
    lines = read_table(spark, root, "memo_lines")
    return lines.select("line_id", F.posexplode(split_tokens("value")).alias("position", "token")).select(
        "line_id", F.col("position").cast("long").alias("position"), "token")


LINE_TOKENS_SQL = """
SELECT line_id, (generate_subscripts(string_split(value, ' '), 1) - 1)::BIGINT AS position,
       unnest(string_split(value, ' ')) AS token FROM memo_lines
"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines split only at '\\n', so a carriage return stays inside its line."""
    return spark.read.option("lineSep", "\n").text(path)


def word_count_job(spark: SparkSession, lines_path: str, out_dir: str,
                   run_id: str | None = None) -> DataFrame:
    """Read text lines, count each token and write ``('word', count)`` lines under
    ``out_dir/<run_id>`` (the application id by default). Returns the counts."""
    counts = word_count(read_lines(spark, lines_path), "value")
    text_sink(counts, out_dir, run_id)
    return counts


def memo_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over the memo lines table."""
    return word_count(read_table(spark, root, "memo_lines"), "value")


WORD_COUNT_SQL = """
SELECT token AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM memo_lines) GROUP BY token
"""


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count over documents cut into lines at each '\\n', as the text job counts."""
    docs = read_table(spark, root, "documents")
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("value"))
    return word_count(lines, "value")


DOCUMENT_WORD_COUNT_SQL = """
SELECT token AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS token
      FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)) GROUP BY token
"""


def top_tokens(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-empty memo tokens, ties by token in byte order."""
    counts = memo_word_count(spark, root).filter(F.col("word") != "")
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "word", "count")


TOP_TOKENS_SQL = """
SELECT row_number() OVER (ORDER BY count DESC, encode(word)) ::BIGINT AS rank, word, count
FROM (SELECT token AS word, count(*)::BIGINT AS count
      FROM (SELECT unnest(string_split(value, ' ')) AS token FROM memo_lines) WHERE token <> '' GROUP BY token)
ORDER BY count DESC, encode(word) LIMIT 20
"""
