"""Prepares a document corpus for training, stage by stage.

Rejects documents of poor quality, keeps one document of each group of near copies, drops
those that contain benchmark passages, mixes the sources to their target weights and writes
the token ids. Each stage reads what the one before has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.decontaminate import find_benchmark_passages
from cardflow.llm.mixing import mix_sources
from cardflow.llm.queries import MIN_QUALITY, index_tokens
from cardflow.llm.set_join import similar_groups
from cardflow.llm.weak_quality import quality_score, train_quality
from cardflow.session import fresh_dir

#: Tells rows apart whose document id is null or repeated. Stored by the first stage, dropped by the fourth.
ROW = "_corpus_row"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, unless an earlier stage has given them one."""
    return docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each with a row key. Null and empty texts go."""
    return with_row_key(docs.filter(quality_score(train_quality(docs), F.col("text")) >= MIN_QUALITY))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group similar by 0.8 in five-word shingles.

    Documents without words stay. One without an id is kept only if its whole group has none.
    """
    docs = with_row_key(docs)
    groups = similar_groups(docs, width=5, percent=80, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW))
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return docs.join(groups.join(kept, ROW, "left_anti"), ROW, "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    docs = with_row_key(docs)
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    leaks = leaks.filter("n_hit > 0").select(F.col("doc_id").alias(ROW))
    return docs.join(leaks, ROW, "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it; some not at all, some twice."""
    docs = with_row_key(docs)
    copies = mix_sources(docs, id_col=ROW).select(F.col("doc_id").alias(ROW), "copies").filter("copies > 0")
    return (docs.join(copies, ROW).select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"))
            .select([c for c in docs.columns if c != ROW]))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids; return where each document's ids lie."""
    return index_tokens(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
