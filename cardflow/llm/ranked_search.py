"""The best documents for every item of a query set, by an exact dual-tree search.

A document is a vector with one coordinate per item term: what the term's occurrences are
worth there. Documents and items are arranged in two trees whose nodes hold the largest value
of each coordinate below them. The product of two nodes bounds every score of their members,
so if it falls short of the weakest kth score of the node's items, the whole batch of pairs is
skipped. What remains is scored exactly. All scores are whole numbers, and sums stay exact in
doubles.

Each scan task returns its own best documents per item, and Spark merges those. Before the
scan, the search of a small sample gives each item a score that its kth document will reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import LETTERS_AND_DIGITS, text_of, text_slices, word_hashes
from cardflow.operators.ranking import top_n_per_group
from cardflow.session import checkpointed

FAN = 8
#: Distinct terms of the items searched for at once, about. More items take several passes.
BLOCK_TERMS = 20_000
#: Entries of a task's table of terms and documents, about 32 MB.
BLOCK_VALUES = 8 << 20
#: Documents searched first to find a floor for each item's kth score: this share, but no more than this many.
SAMPLE_SHARE, SAMPLE_ROWS = 0.02, 1_000_000
NO_ID = np.iinfo(np.int64).max


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, terms): the distinct terms of each item, as hashes. Rows under one id are one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = word_hashes(batch["text"].to_pylist(), LETTERS_AND_DIGITS)
            yield pa.record_batch([batch["item"].take(pa.array(text_of(np.arange(len(terms)), offsets))),
                                   pa.array(terms.view(np.int64))], ["item", "term"])

    texts = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "item string, term long").groupBy("item").agg(F.collect_set("term").alias("terms"))


def _occurrences(texts: list[str | None], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and each pair of a text and one of the sorted ``vocabulary`` that it holds, with its count."""
    terms, offsets = word_hashes(texts, LETTERS_AND_DIGITS)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == terms)
    pairs, times = np.unique(text_of(known, offsets) * len(vocabulary) + at[known], return_counts=True)
    return np.diff(offsets), pairs // len(vocabulary), pairs % len(vocabulary), times


def _statistics(docs: DataFrame, vocabulary: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(len(vocabulary.value), np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch):
                sizes, _, at, _ = _occurrences(part["text"].to_pylist(), vocabulary.value)
                held += np.bincount(at, minlength=len(held))
                filled, total = filled + int(np.count_nonzero(sizes)), total + int(sizes.sum())
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.concatenate(([-2, -1], some))), pa.array(np.concatenate(([filled, total], held[some])))], ["at", "n"])

    counts = dict(map(tuple, docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n")).collect()))
    return counts.pop(-2, 0), counts.pop(-1, 0), np.array([counts.get(i, 0) for i in range(len(vocabulary.value))], np.int64)


class Search:
    """One task's search: the tree of items, and the best documents found for each so far."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, floors: np.ndarray, k: int):
        self.weights, self.k, self.floors = weights, k, floors.copy()
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in terms]
        self.items = [terms]
        while len(self.items[-1]) > 1:
            below = self.items[-1]
            self.items.append([np.unique(np.concatenate(below[i:i + FAN])) for i in range(0, len(below), FAN)])

    def add(self, values: np.ndarray, ids: np.ndarray) -> None:
        """Search documents given as columns of ``values``, one row per term."""
        # Documents with the same strongest term become neighbours, which keeps the bounds close.
        order = np.argsort((values * self.weights[:, None].astype(np.float32)).argmax(axis=0), kind="stable")
        self.ids, self.documents = ids[order], [values[:, order]]
        while self.documents[-1].shape[1] > FAN:
            below = self.documents[-1]
            self.documents.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FAN), axis=1))
        level = len(self.documents) - 1
        self._visit(len(self.items) - 1, 0, level, np.arange(self.documents[level].shape[1]))

    def _visit(self, height: int, item: int, level: int, nodes: np.ndarray) -> None:
        """Compare a node of items with nodes of documents; go on below those that may score high enough."""
        terms = self.items[height][item]
        bounds = self.weights[terms] @ self.documents[level][np.ix_(terms, nodes)]
        leaves = self.floors[item * FAN**height:(item + 1) * FAN**height]
        high = bounds >= leaves.min()
        nodes = nodes[high]
        if not len(nodes):
            return
        if height == level == 0:
            self._keep(item, bounds[high].astype(np.int64), self.ids[nodes])
        elif height >= level:
            for child in range(item * FAN, min((item + 1) * FAN, len(self.items[height - 1]))):
                self._visit(height - 1, child, level, nodes)
        else:
            below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            self._visit(height, item, level - 1, below[below < self.documents[level - 1].shape[1]])

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.best[item][0], scores)), np.concatenate((self.best[item][1], ids))
        first = np.lexsort((ids, -scores))[:self.k]
        self.best[item] = scores[first], ids[first]
        if len(first) == self.k:
            self.floors[item] = max(self.floors[item], scores[first[-1]])


def _search(docs: DataFrame, plan: Broadcast, k: int) -> DataFrame:
    """Each task's best documents as (item, doc_id, score), ``item`` being its place in the plan."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, terms, weights, floors, filled, total = plan.value
        search = Search(terms, weights, floors, k)
        for batch in batches:
            for part in text_slices(batch):
                sizes, doc, at, times = _occurrences(part["text"].to_pylist(), vocabulary)
                length = 50 + 50 * sizes * filled // max(total, 1)
                worth = 1_000_000_000 * times // (1000 * times + 20 * length[doc])
                ids = part["doc_id"].fill_null(NO_ID).to_numpy()
                step = max(FAN, BLOCK_VALUES // len(vocabulary))
                for first in range(0, len(ids), step):
                    some = slice(*np.searchsorted(doc, (first, first + step)))
                    values = np.zeros((len(vocabulary), len(ids[first:first + step])), np.float32)  # all below a million, so exact
                    values[at[some], doc[some] - first] = worth[some]
                    search.add(values, ids[first:first + step])
        for item, (scores, ids) in enumerate(search.best):
            if len(scores):
                yield pa.record_batch([pa.array(np.full(len(ids), item)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                      ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, block: list, k: int) -> DataFrame:
    """(item, doc_id, score) of the best documents of each task for a block of items."""
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    terms = [np.array(r["terms"], np.int64).view(np.uint64) for r in block]
    vocabulary = np.unique(np.concatenate(terms))
    filled, total, holders = _statistics(docs, share(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) if n else 0 for n in holders], np.float64)
    # Terms that no document holds, or that weigh nothing, cannot add to a score.
    useful = np.flatnonzero(weights > 0)
    places = [np.searchsorted(vocabulary[useful], t[np.isin(t, vocabulary[useful])]) for t in terms]
    vocabulary, weights = vocabulary[useful], weights[useful]
    # Items with the same weightiest term become neighbours in the tree.
    some = sorted((i for i, p in enumerate(places) if len(p)), key=lambda i: places[i][weights[places[i]].argmax()])
    names = spark.createDataFrame([(place, block[i]["item"]) for place, i in enumerate(some)], "place long, name string")
    if not some:
        return names.selectExpr("name AS item", "0L AS doc_id", "0L AS score")
    places, floors = [places[i] for i in some], np.ones(len(some))
    sample = docs.sample(min(SAMPLE_SHARE, SAMPLE_ROWS / filled), seed=0)
    found = _search(sample, share((vocabulary, places, weights, floors, filled, total)), k)
    kth = top_n_per_group(found, ["item"], [F.desc("score")], k).filter(F.col("rank") == k)
    for row in kth.collect():
        floors[row["item"]] = row["score"]
    found = _search(docs, share((vocabulary, places, weights, floors, filled, total)), k)
    return found.join(F.broadcast(names), found["item"] == names["place"]).select(F.col("name").alias("item"), "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item, as item_id, rank (from 1), doc_id and score.

    Terms are runs of letters and digits (all non-ASCII characters count as letters), A-Z folded
    to lower case. A document scores for each distinct term of the item: more for a rare term,
    for many occurrences and for a short text. Only scores above 0 count. Equal scores go by
    ascending document id, a null id last. Null and empty texts have no terms and are never
    found. Repeated documents are ranked one by one; rows under one item id, also a null one,
    are one item. Empty tables give no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    terms = checkpointed(_item_terms(items, item_id_col, item_text_col))
    blocks = (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = []
    for n in range(blocks):
        block = terms.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).collect()
        if block:
            found.append(_search_block(texts, block, k))
    if not found:
        found = [texts.limit(0).selectExpr("text AS item", "doc_id", "0L AS score")]
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_n_per_group(reduce(DataFrame.unionByName, found), ["item"], order, k)
    return ranked.select(F.col("item").cast(items.schema[item_id_col].dataType).alias("item_id"),
                         F.col("rank").cast("int").alias("rank"), "doc_id", "score")
