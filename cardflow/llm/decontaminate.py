"""Benchmark passages inside documents, by a prefix-filtered containment join.

Every run of ``width`` words of a benchmark item is a set of shingles that a document must
contain whole. For full containment one shingle is the necessary prefix: the rarest, by its
count over all documents. Documents are probed for those rare shingles only. A hit fixes
where the run would have to start; it must fit into the document there, and is then
compared word for word (by 64-bit hash).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import LETTERS_AND_DIGITS, runs_at, text_of, text_slices, windows, word_hashes
from cardflow.session import checkpointed

SHINGLE = 3
#: Item runs sent to the executors at once: at most 8 MB. A larger benchmark takes several passes.
BLOCK_RUNS = 100_000


def _item_runs(items: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Runs of each item as (item, run, size, words); a shorter item is one run."""
    schema = "item string, run long, size int, words binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = word_hashes(batch["text"].to_pylist(), LETTERS_AND_DIGITS)
            rows = []
            for i, item in enumerate(batch["item"].to_pylist()):
                lo, hi = offsets[i], offsets[i + 1]
                size = min(width, hi - lo)
                starts = np.arange(lo, hi - size + 1) if size else np.empty(0, np.int64)
                keys = runs_at(hashes, starts, size).view(np.int64)
                rows += [(item, k, size, hashes[s:s + size].tobytes()) for k, s in zip(keys, starts, strict=True)]
            names = ["item", "run", "size", "words"]
            types = [pa.string(), pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return items.select(F.col(id_col).cast("string").alias("item"),
                        F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Shingle hashes of runs of equal size, one row per run."""
    n, size = words.shape
    width = min(SHINGLE, size)
    starts = (np.arange(n)[:, None] * size + np.arange(size - width + 1)).ravel()
    return runs_at(words.ravel(), starts, width).reshape(n, -1)


def _over_texts(docs: DataFrame, look: Callable, schema: str) -> DataFrame:
    """Apply ``look(rows, hashes, offsets)`` to slices of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield look(part, *word_hashes(part["text"].to_pylist(), LETTERS_AND_DIGITS))

    return docs.mapInArrow(run, schema)


def _counts(docs: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the sorted shingles ``keys[width]`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def look(_rows, hashes, offsets):
        out = []
        for width, wanted in shared.value.items():
            runs, _ = windows(hashes, offsets, width)
            at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
            found, times = np.unique(at[wanted[at] == runs], return_counts=True)
            out.append((np.full(len(found), width), found, times))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)]
        return pa.record_batch([pa.array(c) for c in columns], ["width", "at", "times"])

    counts = {width: np.zeros(len(k), np.int64) for width, k in keys.items()}
    found = _over_texts(docs, look, "width long, at long, times long").groupBy("width", "at").agg(F.sum("times").alias("times"))
    for width, at, times in found.collect():
        counts[width][at] = times
    return counts


def _prefixes(docs: DataFrame, block: list) -> list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run size: shingle width, and sorted by rarest shingle: that shingle, its place and the run.

    Runs with a shingle that no document has are left out: they occur nowhere.
    """
    sizes = np.array([r["size"] for r in block])
    runs = np.array([r["run"] for r in block], np.int64).view(np.uint64)
    words = {s: np.frombuffer(b"".join(r["words"] for r in block if r["size"] == s), np.uint64).reshape(-1, s)
             for s in np.unique(sizes)}
    shingles = {s: _shingles(w) for s, w in words.items()}
    widths = {min(SHINGLE, s) for s in shingles}
    keys = {w: np.unique(np.concatenate([x.ravel() for s, x in shingles.items() if min(SHINGLE, s) == w])) for w in widths}
    counts = _counts(docs, keys)
    out = []
    for size, found in shingles.items():
        width = min(SHINGLE, size)
        times = counts[width][np.searchsorted(keys[width], found)]
        place = np.argmin(times, axis=1)
        rows = np.arange(len(found))
        occurs = times[rows, place] > 0
        rare, place, run = found[rows, place][occurs], place[occurs], runs[sizes == size][occurs]
        order = np.argsort(rare)
        if len(order):
            out.append((int(size), width, rare[order], place[order], run[order]))
    return out


def _match(docs: DataFrame, prefixes: list) -> DataFrame:
    """Where the runs occur: (row, doc_id, n_words, spans, runs); spans are disjoint word ranges."""
    shared = docs.sparkSession.sparkContext.broadcast(prefixes)

    def look(rows, hashes, offsets):
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for size, width, rare, place, run in shared.value:
            probes, at = windows(hashes, offsets, width)
            lo = np.searchsorted(rare, probes)
            some = np.flatnonzero(rare[np.minimum(lo, len(rare) - 1)] == probes)
            lo = lo[some]
            times = np.searchsorted(rare, probes[some], side="right") - lo
            which = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at[some], times)
            doc = text_of(at, offsets)
            start = at - place[which]
            fits = (start >= offsets[doc]) & (start + size <= offsets[doc + 1])
            start, which = start[fits], which[fits]
            same = runs_at(hashes, start, size) == run[which]
            hits.append((start[same], np.full(same.sum(), size), run[which[same]]))
        start, size, run = map(np.concatenate, zip(*hits, strict=True))
        edges = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(start + size, minlength=len(hashes) + 1)
        covered = np.concatenate(([0], np.cumsum(edges)[:-1] > 0, [0])).astype(np.int8)
        doc, spans, found = text_of(start, offsets), [], []
        order = np.argsort(doc, kind="stable")
        ends = np.searchsorted(doc[order], np.arange(len(rows) + 1))
        for i in range(len(rows)):
            if ends[i] == ends[i + 1]:
                spans.append([])
                found.append([])
                continue
            inside = np.concatenate(([0], covered[offsets[i] + 1:offsets[i + 1] + 1], [0]))
            edge = np.flatnonzero(np.diff(inside))
            spans.append([{"lo": int(a), "hi": int(b)} for a, b in zip(edge[::2], edge[1::2], strict=True)])
            found.append(np.unique(run[order[ends[i]:ends[i + 1]]]).view(np.int64))
        return pa.record_batch(
            [rows["row"], rows["doc_id"], pa.array(np.diff(offsets)), pa.array(spans, pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())]))),
             pa.array(found, pa.list_(pa.int64()))], ["row", "doc_id", "n_words", "spans", "runs"])

    return _over_texts(docs, look, "row long, doc_id long, n_words long, spans array<struct<lo:long,hi:long>>, runs array<long>")


#: Words covered by ranges that may overlap.
_COVERED = """aggregate(array_sort(spans), named_struct('hi', 0L, 'n', 0L),
    (a, s) -> named_struct('hi', greatest(a.hi, s.hi), 'n', a.n + greatest(s.hi - greatest(a.hi, s.lo), 0L)), a -> a.n)"""


def find_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
                            text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents with the benchmark passages that they contain.

    Words are letters and digits (all non-ASCII characters count as letters), A-Z folded to
    lower case. A passage is any run of ``width`` words of an item, or the whole of a
    shorter one. Returns one row per input row: doc_id, n_words, n_hit (words inside any
    passage), ``spans`` (word ranges of the passages) and ``items`` (sorted distinct item ids
    as strings). Null and empty texts have no words; items without words or without an id
    name nothing. Rows under one or no document id are looked at one by one. An empty
    benchmark or document table is fine; other columns are ignored. ``docs`` is read several
    times and must give its rows in the same order, as stored tables do.
    """
    runs = checkpointed(_item_runs(items, width, item_id_col, item_text_col))
    distinct = runs.dropDuplicates(["run", "size"]).select("run", "size", "words")
    blocks = max(1, -(-distinct.count() // BLOCK_RUNS))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    passes = []
    for block in range(blocks):
        rows = distinct.filter(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block).collect()
        passes.append(_match(docs, _prefixes(docs, rows) if rows else []))
    found = checkpointed(reduce(DataFrame.union, passes).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("runs"))).alias("runs")))
    named = (found.select("row", F.explode("runs").alias("run")).join(runs.select("run", "item").distinct(), "run")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return found.join(named, "row", "left").select(
        "doc_id", "n_words", F.expr(_COVERED).alias("n_hit"), "spans",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
