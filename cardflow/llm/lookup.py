"""Exact corpus-wide statistics for keys that are too many to shuffle one row each.

Documents are dealt into chunks of a few megabytes. A chunk asks about its distinct
64-bit keys once: sorted, packed and cut by key range, so that each range of keys meets
in one group. The group adds up what all chunks said about a key and answers each chunk
with the keys that matter to it. A key held by a third of all documents costs one entry
per chunk, not one per occurrence, and nothing passes through the driver. There are never
more packed rows than keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
REQUESTS = "bucket int, chunk long, keys binary, amounts binary"
ANSWERS = "chunk long, keys binary, amounts binary"


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as byte planes (all lowest bytes first), as many as the largest needs.

    High planes are mostly zero, so the shuffle's compression removes them.
    """
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + np.ascontiguousarray(planes.T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


class Chunks:
    """Documents dealt into chunks by a hash of their id, as (chunk, doc_id, text).

    Every step over the same ``Chunks`` groups the same rows by the same column, so Spark
    shuffles the texts once and reuses that exchange. Chunks are ``larger`` times the usual size
    for keys that repeat often within a chunk.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", larger: int = 1):
        size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Small inputs are cut finer to use all cores, but not so fine that packing loses its point.
        self.count = max(min(2 * parts, size >> 20), size // CHUNK_BYTES) // larger + 1
        self.buckets = int(max(min(2 * parts, size >> 22), size // BUCKET_BYTES) + 1)
        self.rows = docs.select(
            self.of(F.col(id_col)), F.col(id_col).cast("long").alias("doc_id"),
            F.col(text_col).cast("string").alias("text"))

    def of(self, doc_id):
        """The chunk of a document id."""
        return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(self.count)).cast("long").alias("chunk")

    def ask(self, keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """Requests from the documents alone: ``keys`` gives a chunk's sorted distinct keys and amounts."""
        buckets = self.buckets

        def run(chunk: pa.Table) -> pa.Table:
            return request(chunk["chunk"][0].as_py(), *keys(chunk), buckets)

        return self.rows.groupBy("chunk").applyInArrow(run, REQUESTS)

    def with_answers(self, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``run`` gets a chunk's documents and the answers (or other rows) for that chunk."""

        def both(docs: pa.Table, found: pa.Table) -> pa.Table:
            return run(docs, found) if len(docs) else _empty(schema)

        return self.rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(both, schema)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(),
          "double": pa.float64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}


def table(schema: str, *columns) -> pa.Table:
    """An Arrow table with the names and types of a Spark schema text."""
    fields = [f.strip().rsplit(" ", 1) for f in schema.split(",")]
    return pa.table([pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields, strict=True)],
                    names=[n for n, _ in fields])


def _empty(schema: str) -> pa.Table:
    return table(schema, *[[] for _ in schema.split(",")])


def range_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted keys pass from one of ``buckets`` equal ranges to the next, with both ends."""
    bounds = np.arange(1, buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def request(chunk: int, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> pa.Table:
    """Cut sorted distinct keys by range into one row per bucket that gets any."""
    cuts = range_cuts(keys, buckets)
    full = np.flatnonzero(np.diff(cuts))
    return table(REQUESTS, full.astype(np.int32), np.full(len(full), chunk),
                 [pack_sorted(keys[cuts[b]:cuts[b + 1]]) for b in full],
                 [pack(amounts[cuts[b]:cuts[b + 1]]) for b in full])


def answer(requests: DataFrame, matters: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Add up the amounts of equal keys; tell each chunk those of its keys whose total ``matters``."""

    def run(asked: pa.Table) -> pa.Table:
        keys = [unpack_sorted(k) for k in asked["keys"].to_pylist()]
        cuts = np.concatenate(([0], np.cumsum([len(k) for k in keys])))
        keys = np.concatenate(keys)
        amounts = np.concatenate([unpack(a) for a in asked["amounts"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        totals = np.add.reduceat(amounts[order], heads)
        each = np.empty(len(keys), np.uint64)
        each[order] = np.repeat(totals, np.diff(np.append(heads, len(keys))))
        told = matters(each)
        out = []
        for i, chunk in enumerate(asked["chunk"].to_pylist()):
            part = slice(cuts[i], cuts[i + 1])
            if told[part].any():
                out.append((chunk, pack_sorted(keys[part][told[part]]), pack(each[part][told[part]])))
        return table(ANSWERS, *(zip(*out, strict=True) if out else ([], [], [])))

    return requests.groupBy("bucket").applyInArrow(run, ANSWERS)


class Answers:
    """What a chunk was told: sorted keys and their totals."""

    def __init__(self, found: pa.Table):
        parts = sorted(((unpack_sorted(k), unpack(a)) for k, a in zip(
            found["keys"].to_pylist(), found["amounts"].to_pylist(), strict=True)), key=lambda p: p[0][0])
        self.keys = np.concatenate([np.empty(0, np.uint64), *(k for k, _ in parts)])
        self.totals = np.concatenate([np.empty(0, np.uint64), *(a for _, a in parts)])

    def total(self, keys: np.ndarray) -> np.ndarray:
        """The total of each key, 0 for keys that the answers leave out."""
        if not len(self.keys):
            return np.zeros(len(keys), np.uint64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.totals[at], np.uint64(0))
