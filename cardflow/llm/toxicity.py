"""Toxicity scores from word n-grams and skip-grams, learnt by FTRL-proximal regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.linear import LinearModel, distinct_pairs, train_ftrl
from cardflow.llm.lookup import table
from cardflow.llm.words import LETTERS_AND_DIGITS, mix, text_of, text_slices, word_hashes

BITS = 20
#: Labelled documents to learn from, at most. They are chosen by a hash of their id.
TRAINING_DOCS = 12_000
#: Evidence that a feature needs before it gets a weight. Few words make a text toxic.
SPARSITY = 8.0


def word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words, pairs of neighbours and pairs with one word between, and their texts."""
    hashes, offsets = word_hashes(texts, LETTERS_AND_DIGITS)
    owner = text_of(np.arange(len(hashes)), offsets)
    found, owners = [hashes], [owner]
    for step in (1, 2):
        together = owner[step:] == owner[:-step]
        found.append(mix(hashes[:-step] * np.uint64(2 * step + 1) + hashes[step:])[together])
        owners.append(owner[step:][together])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS, learn_from: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> LinearModel:
    """Learn from labelled documents, at most about ``most_docs`` of them.

    ``learn_from`` is a condition on the ``doc_id`` of rows that may be learnt from. Rows
    with a null id, text or label teach nothing.
    """
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("target")).dropna()
    if learn_from is not None:
        marks = marks.filter(learn_from)
    share = most_docs / max(most_docs, marks.count())
    marks = marks.filter(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) < int(share * (1 << 30)))
    schema = "target double, features binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                features, owner = distinct_pairs(*word_features(part["text"].to_pylist()))
                cuts = np.searchsorted(owner, np.arange(len(part) + 1))
                packed = [features[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield from table(schema, part["target"], packed).to_batches()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = texts.join(marks, "doc_id").select("text", "target").mapInArrow(run, schema)
    examples = [(np.frombuffer(r["features"], np.int32), r["target"]) for r in rows.toLocalIterator()]
    # A fixed order that does not depend on how Spark dealt the rows.
    examples.sort(key=lambda e: (e[0].tobytes(), e[1]))
    np.random.default_rng(0).shuffle(examples)
    return train_ftrl(examples, BITS, l1=SPARSITY)


def score_toxicity(docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, 0 to 1.

    Null and empty texts get the score of a text without features. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.dense()
        for batch in batches:
            for part in text_slices(batch):
                scores = shared.value.score(weights, *word_features(part["text"].to_pylist()), len(part))
                yield from table("doc_id long, score double", part["doc_id"], scores).to_batches()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double")
