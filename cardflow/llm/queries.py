"""Corpus queries over a dataset folder, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.decontaminate import find_benchmark_passages
from cardflow.llm.exact_dedup import exact_duplicates
from cardflow.llm.language_model import score_documents
from cardflow.llm.mixing import mix_sources
from cardflow.llm.ranked_search import rank_documents
from cardflow.llm.repetition import apply_quality_rules
from cardflow.llm.set_join import similar_groups
from cardflow.llm.substring_dedup import remove_repeats
from cardflow.llm.token_files import token_index, write_token_ids
from cardflow.llm.toxicity import score_toxicity, train_toxicity
from cardflow.llm.weak_quality import quality_score, train_quality
from cardflow.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2
#: Very short texts say little and score near one half; they stay.
MIN_QUALITY = 0.4


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int):
    """A document's fold: a checksum of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def index_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` as ORC files in the shared work folder and index what was written.

    The tokenizer's file is looked up in the folder that TOKENIZER_DIR names.
    """
    path = fresh_dir(spark, "token-ids")
    write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT)
    return token_index(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, with their count and checksum."""
    return index_tokens(spark, _table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score from weakly labelled training, and whether it is kept."""
    docs = _table(spark, root, "documents")
    scored = docs.select("doc_id", quality_score(train_quality(docs), F.col("text")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= MIN_QUALITY)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and the verdict of the quality rules for each document."""
    return apply_quality_rules(_table(spark, root, "documents"))


def _learns(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 7 != 2


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a trigram model; one fold in seven is held out."""
    scored = score_documents(_table(spark, root, "documents"), order=3, learns=_learns)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; labels of one fold in five are held out of training."""
    docs = _table(spark, root, "documents")
    model = train_toxicity(docs, _table(spark, root, "labels"), learn_from=_fold(5) != 0)
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere, and a checksum of the others."""
    return remove_repeats(_table(spark, root, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(_table(spark, root, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of benchmark items, and those items."""
    found = find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays of all with the same text but for white space."""
    return exact_duplicates(_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=50)
