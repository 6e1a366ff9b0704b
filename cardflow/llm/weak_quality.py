"""A quality classifier without hand-made labels.

Simple heuristics vote on every document: good, bad or no opinion. They overlap and err, so
expectation-maximisation estimates how reliable each one is from how often they agree, over
all documents. The resulting probabilities train a hashed linear scorer on word shapes,
which also judges documents on which the heuristics have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cardflow.llm.linear import LinearModel, train_ftrl
from cardflow.llm.lookup import table
from cardflow.llm.words import mix, text_of, text_slices, word_hashes

BITS = 16
#: Text read at a time; its measures take many times as much memory.
SLICE_BYTES = 512 << 10
#: Documents that the scorer is trained on, at most. They are chosen by a hash of their text.
TRAINING_DOCS = 12_000

#: Heuristics as (measure, good up to, bad from), as shares of a document's words or characters.
HEURISTICS = (
    ("punctuation", 0.06, 0.12),
    ("markup", 0.02, 0.15),
    ("capitals", 0.10, 0.25),
    ("exclamations", 0.03, 0.15),
    ("stutters", 0.03, 0.12),
    ("bare_symbols", 0.02, 0.12),
    ("top_word", 0.12, 0.25),
    ("repeated_pairs", 0.35, 0.60),
)
#: Shorter documents say too little about these shares.
MIN_WORDS = 20
_SHORT_BLIND = ("punctuation", "top_word", "repeated_pairs")

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SHAPES = bytes(
    ord("a") if b >= 128 or 97 <= b <= 122 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)


def _shape(text: str | None) -> str:
    """The text with every run of small letters, capitals, digits or one symbol as one character."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_SHAPES), np.uint8)
    return data[np.diff(data, prepend=np.uint8(0)) != 0].tobytes().decode("ascii")


def _shares(keys: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct keys with their share of its words."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    heads = np.flatnonzero((np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0) | (np.diff(owner, prepend=-1) != 0))
    times = np.diff(np.append(heads, len(keys)))
    return keys[heads], owner[heads], times / np.maximum(sizes[owner[heads]], 1)


@dataclass(frozen=True)
class _Texts:
    """What heuristics and scorer read of a slice of documents."""

    votes: np.ndarray
    features: np.ndarray
    owner: np.ndarray


def _read(texts: list[str | None]) -> _Texts:
    n = len(texts)
    hashes, offsets = word_hashes(texts)
    sizes, owner = np.diff(offsets), text_of(np.arange(len(hashes)), offsets)
    share = lambda x: x / np.maximum(sizes, 1)
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    count = lambda chars: np.array([len(e) - len(e.translate(None, chars)) for e in encoded])
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    most = np.zeros(n)
    _, of, part = _shares(hashes, owner, sizes)
    np.maximum.at(most, of, part)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[owner[:-1] == owner[1:]]
    first = np.bincount(_shares(pairs, owner[:-1][owner[:-1] == owner[1:]], sizes)[1], minlength=n)

    shapes, shape_offsets = word_hashes([_shape(t) for t in texts])
    bare = np.array([e.count(b" | ") for e in encoded])
    measures = {
        "punctuation": count(_PUNCTUATION) / np.maximum([len(e) for e in encoded], 1),
        "markup": share(count(b"#*$%&<>")),
        "capitals": count(bytes(range(65, 91))) / np.maximum(count(bytes(range(65, 91)) + bytes(range(97, 123))), 1),
        "exclamations": share(count(b"!")),
        "stutters": share(np.bincount(owner[stutter], minlength=n)),
        "bare_symbols": share(bare),
        "top_word": most,
        "repeated_pairs": np.maximum(sizes - 1 - first, 0) / np.maximum(sizes - 1, 1),
    }
    votes = np.zeros((n, len(HEURISTICS)), np.int64)
    for k, (name, good, bad) in enumerate(HEURISTICS):
        votes[:, k] = np.where(measures[name] >= bad, 2, np.where(measures[name] <= good, 1, 0))
        votes[(sizes == 0) | (name in _SHORT_BLIND) & (sizes < MIN_WORDS), k] = 0

    # A feature is a word shape (and whether the word repeats the one before) at a level of its share.
    keys, of, part = _shares(mix(shapes + stutter[: len(shapes)]), text_of(np.arange(len(shapes)), shape_offsets), sizes)
    level = np.clip(np.log2(np.maximum(part, 2**-7)) + 7, 0, 7).astype(np.int64)
    features, owners = [], []
    for k in range(8):
        features.append(mix(keys[level >= k] + np.uint64(k << 56)))
        owners.append(of[level >= k])
    return _Texts(votes, (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners))


def label_model(votes: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern of votes (0 none, 1 good, 2 bad) belongs to a good document.

    Expectation-maximisation with one table per heuristic: how it votes on good and on bad
    documents. Heuristics look for different faults, so it starts from "any bad vote is
    right" and then learns which of them contradict the others too often. They are taken as
    independent given the quality. Patterns without any vote get the share of good documents.
    """
    posterior = np.where((votes == 2).any(1), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([posterior * times, (1 - posterior) * times])
        log = np.log(weights.sum(1) + 1)[:, None] + np.zeros(len(votes))
        for k in range(votes.shape[1]):
            table_k = np.stack([np.bincount(votes[:, k], w, minlength=3) for w in weights]) + 1.0
            rate = table_k / table_k.sum(1, keepdims=True)
            # A heuristic that has no opinion says nothing about quality.
            log += np.where(votes[:, k] > 0, np.log(rate[:, votes[:, k]] / (1 - rate[:, [0]])), 0.0)
        posterior = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return posterior


def train_quality(docs: DataFrame, most_docs: int = TRAINING_DOCS, text_col: str = "text") -> LinearModel:
    """Fit the label model on the votes over all documents and the scorer on at most about ``most_docs``.

    What reaches the driver is bounded: one count per pattern of votes, and the features of
    the training documents. Null and empty texts get no votes. An empty table gives a model
    that scores one half.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    limit = int(min(1.0, most_docs / max(1, docs.count())) * (1 << 30))
    texts = texts.withColumn("taught", F.pmod(F.xxhash64("text", F.lit("train")), F.lit(1 << 30)) < limit)
    schema = "pattern long, times long, features binary"
    powers = 3 ** np.arange(len(HEURISTICS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                read = _read(part["text"].to_pylist())
                patterns, times = np.unique(read.votes @ powers, return_counts=True)
                yield from table(schema, patterns, times, [None] * len(patterns)).to_batches()
                chosen = np.flatnonzero(part["taught"].to_numpy(zero_copy_only=False))
                order = np.argsort(read.owner, kind="stable")
                cuts = np.searchsorted(read.owner[order], np.arange(len(part) + 1))
                packed = [np.unique(read.features[order[cuts[i]:cuts[i + 1]]]).astype(np.int32).tobytes() for i in chosen]
                yield from table(schema, (read.votes @ powers)[chosen], np.zeros(len(chosen), np.int64), packed).to_batches()

    rows = texts.mapInArrow(run, schema).groupBy("pattern", "features").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("rows"))
    found = rows.toArrow().to_pylist()
    if not found:
        return train_ftrl([], BITS)
    counted = {r["pattern"]: r["times"] for r in found if r["features"] is None}
    votes = np.array(list(counted))[:, None] // powers % 3
    good = dict(zip(counted, label_model(votes, np.array(list(counted.values()))), strict=True))
    taught = sorted((r["pattern"], bytes(r["features"])) for r in found if r["features"] is not None)
    examples = [(np.frombuffer(features, np.int32), good[pattern]) for pattern, features in taught]
    np.random.default_rng(0).shuffle(examples)
    return train_ftrl(examples, BITS)


def quality_score(model: LinearModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts score 0."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.dense()
        for texts in batches:
            out = [np.empty(0)]
            for part in text_slices(pa.record_batch([texts], ["text"]), SLICE_BYTES):
                read = _read(part["text"].to_pylist())
                filled = np.bincount(read.owner, minlength=len(part)) > 0
                out.append(np.where(filled, model.score(weights, read.features, read.owner, len(part)), 0.0))
            yield pa.array(np.concatenate(out))

    return F.arrow_udf(score, DoubleType())(text.cast("string"))
