"""Quality rules on repetition inside a document, from a suffix array over its words.

The suffix array sorts all word positions of a text by what follows them. The longest
common prefixes of neighbours delimit its maximal repeated substrings. Documents are
rejected when repeats cover too much of them or when one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.lookup import table
from cardflow.llm.words import mix, text_slices, word_hashes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def _refine(ranks: np.ndarray, suffixes: np.ndarray, active: np.ndarray, known: int) -> np.ndarray:
    """Sort suffixes equal in their first ``known`` words by the next ``known``; return those still equal.

    The rank of a suffix is the first place of its group of equals; ``active`` lists the
    suffixes of all groups of two or more, group by group.
    """
    group = ranks[active]
    key = group.astype(np.int64) << 32 | ranks[active + known]
    order = np.argsort(key, kind="stable")
    active, key, group = active[order], key[order], group[order]
    place = np.arange(len(active))
    first = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, place, 0))
    suffixes[group + place - first] = active
    heads = np.flatnonzero(np.diff(key, prepend=-1) != 0)
    sizes = np.diff(np.append(heads, len(key)))
    ranks[active] = group + np.repeat(heads, sizes) - first
    return active[np.repeat(sizes, sizes) > 1]


def longest_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest run from it on that its text repeats elsewhere.

    Lengths 1 are given as 0.
    """
    n_texts = len(offsets) - 1
    owner = np.repeat(np.arange(n_texts), np.diff(offsets))
    # One array for all texts: words differ from text to text, and each text ends with a mark of its own.
    symbols = np.empty(len(hashes) + n_texts, np.uint64)
    at = np.arange(len(hashes)) + owner
    symbols[at] = hashes ^ mix(owner + 1)
    symbols[offsets[1:] + np.arange(n_texts)] = mix(np.arange(n_texts) + (1 << 40))
    suffixes = np.argsort(symbols)
    heads = np.flatnonzero(np.concatenate(([True], np.diff(symbols[suffixes]) != 0)))
    sizes = np.diff(np.append(heads, len(symbols)))
    ranks = np.empty(len(symbols), np.int32)
    ranks[suffixes] = np.repeat(heads, sizes)
    active, levels = suffixes[np.repeat(sizes, sizes) > 1], []
    while len(active):
        levels.append(ranks.copy())
        active = _refine(ranks, suffixes, active, 1 << len(levels) - 1)
    best = np.zeros(len(symbols), np.int64)
    if len(levels) > 1:
        a, b = suffixes[:-1], suffixes[1:]
        close = levels[1][a] == levels[1][b]
        a, b = a[close], b[close]
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            common += (levels[k][a + common] == levels[k][b + common]).astype(np.int64) << k
        np.maximum.at(best, a, common)
        np.maximum.at(best, b, common)
    return best[at]


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any of the ranges."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _duplicate_lines(data: bytes) -> int:
    lines = data.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    seen, again = set(), 0
    for line in lines:
        again += line in seen and bool(line.strip(WHITE_SPACE))
        seen.add(line)
    return again


MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "covered_words long, longest_repeat long")


def measure_repetition(docs: DataFrame, min_repeat: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document that its quality rules read.

    Returns one row per input row: doc_id, n_words, word_chars (characters in words),
    n_symbols (markup characters), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in runs of three found more than once), covered_words (words in
    repeated substrings of at least ``min_repeat`` words) and longest_repeat (words).
    Null and empty texts count 0 everywhere. Repeated rows are measured alike; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part["text"].to_pylist()
                hashes, offsets = word_hashes(texts)
                longest, n = longest_repeats(hashes, offsets), len(hashes)
                threes, long = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= min_repeat)
                sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[offsets])
                most = [int(longest[a:b].max(initial=0)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
                yield from table(
                    MEASURES, part["doc_id"], np.diff(offsets),
                    [len(t or "") - len(e) + len(e.translate(None, WHITE_SPACE)) for t, e in zip(texts, encoded, strict=True)],
                    [len(e) - len(e.translate(None, SYMBOLS)) for e in encoded], [_duplicate_lines(e) for e in encoded],
                    sums(covered(threes, np.full(len(threes), 3), n)), sums(covered(long, longest[long], n)), most).to_batches()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, MEASURES)


def apply_quality_rules(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, max_covered: float = 0.3,
                        max_repeat: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``measure_repetition`` with the verdicts base_failed and kept.

    A document fails the base rules with fewer than ``min_words`` words, or if more than
    ``most_repeated`` of them lie in repeated runs of three. It is kept if it passes them,
    long repeats cover at most ``max_covered`` of it, and none exceeds ``max_repeat`` words.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    kept = ~failed & (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return measure_repetition(docs, id_col=id_col, text_col=text_col).withColumns({"base_failed": failed, "kept": kept})
