"""Removal of long passages that occur more than once in a corpus, by fixed-block anchors.

Each document is cut into non-overlapping reference blocks of ``(window + 1) // 2`` words.
Every run of ``window`` words contains one whole block, wherever it starts, so two equal
runs meet when every rolling run of block length is looked up among the blocks. Hits are
then extended on both sides: the runs of ``window`` words around a hit are compared
exactly across the corpus, and their union is the set of maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardflow.llm.lookup import Answers, Chunks, answer, request, table
from cardflow.llm.words import text_of, windows, word_hashes

IS_BLOCK = 1 << 28
#: Anchors travel with 48 of their 64 bits; a chance match only costs one more comparison.
_ANCHOR_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def _rolling(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts)
    return *windows(hashes, offsets, width), hashes, offsets


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, with 1 for those found once and 2 for the others."""
    found, times = np.unique(keys, return_counts=True)
    return found, np.minimum(times, 2).astype(np.uint64)


def _near_hits(docs: pa.Table, anchors: Answers, window: int) -> np.ndarray:
    """Hashes of the runs of ``window`` words that contain a hit."""
    block = (window + 1) // 2
    runs, starts, hashes, offsets = _rolling(docs["text"].to_pylist(), block)
    hit = np.zeros(len(hashes) + 1, np.int64)
    hit[starts + 1] = anchors.total(runs & _ANCHOR_BITS) > 0
    before = np.cumsum(hit)
    runs, starts = windows(hashes, offsets, window)
    return runs[before[starts + window - block + 1] > before[starts]]


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that lies in a run of ``window`` words found anywhere else too.

    Words are separated by ASCII white space and compared as they are. All occurrences of
    a repeat go, the first included, and repeats are judged on the input, not on what is
    left of it. Returns one row per input row: doc_id, n_words, n_removed and ``kept``, the
    remaining words joined by single spaces. Null, empty and short texts keep all their
    words (``kept`` is then never null); repeated rows repeat each other. Other columns of
    ``docs`` are ignored.
    """
    chunks, buckets = Chunks(docs, id_col, text_col), None
    buckets = chunks.buckets
    block = (window + 1) // 2

    def blocks_and_probes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        runs, starts, _, offsets = _rolling(rows["text"].to_pylist(), block)
        runs &= _ANCHOR_BITS
        keys, times = _distinct(runs)
        is_block = (starts - offsets[text_of(starts, offsets)]) % block == 0
        times[np.searchsorted(keys, np.unique(runs[is_block]))] += np.uint64(IS_BLOCK)
        return keys, times

    def extend(rows: pa.Table, found: pa.Table) -> pa.Table:
        runs = _near_hits(rows, Answers(found), window)
        return request(rows["chunk"][0].as_py(), *_distinct(runs), buckets)

    schema = "doc_id long, n_words long, n_removed long, kept string"

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        repeats, texts = Answers(found), rows["text"].to_pylist()
        runs, starts, hashes, offsets = _rolling(texts, window)
        starts = starts[repeats.total(runs) > 0]
        edges = np.bincount(starts, minlength=len(hashes) + window + 1)
        edges[window:] -= edges[:-window].copy() if window else 0
        gone = np.cumsum(edges)[: len(hashes)] > 0
        kept, removed = [], []
        for i, text in enumerate(texts):
            words, out = (text or "").encode("utf-8", "surrogatepass").split(), gone[offsets[i]:offsets[i + 1]]
            removed.append(int(out.sum()))
            if removed[-1]:
                words = [words[k] for k in np.flatnonzero(~out)]
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return table(schema, rows["doc_id"], np.diff(offsets), removed, kept)

    anchors = answer(chunks.ask(blocks_and_probes), lambda n: (n >= IS_BLOCK) & (n % IS_BLOCK >= 2))
    repeats = answer(chunks.with_answers(anchors, extend, "bucket int, chunk long, keys binary, amounts binary"),
                     lambda n: n >= 2)
    return chunks.with_answers(repeats, cut, schema)
