"""N-gram language model scores for every document, from counts over all training documents.

The model is too large to send around, so its trie is cut by the last words of the n-grams:
each part is built where all counts of its n-grams meet, and answers what the documents ask of
it. A chunk of documents asks once for the counts of its distinct n-grams of every length, and
works out the probabilities itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.lookup import Chunks, pack, pack_sorted, range_cuts, table, unpack, unpack_sorted
from cardflow.llm.ngram_trie import TrieLevel, log10_of, quantise
from cardflow.llm.words import FOLD_CASE, mix, word_hashes

#: Weight of the shorter context's estimate, in observations.
PRIOR = 100.0
BEGIN, END = np.uint64(0x5D0C_0001), np.uint64(0x5D0C_0002)
_WORD_BITS, _WORD = np.uint64(32), np.uint64((1 << 32) - 1)
#: N-grams of several words are told apart by 56 bits: of a billion, about 14 share theirs with another.
_PHRASE = np.uint64((1 << 64) - (1 << 8))
#: Context counts enter an estimate in steps of a sixth of a doubling.
_COUNT_STEPS = 6
_ASKED = "level int, bucket int, chunk long, keys binary, sizes binary, before binary, counts binary"
_TOLD = "chunk long, level int, bucket int, tokens long, kinds long, totals binary, counts binary"


class _Tokens:
    """The tokens of a chunk: each text's words and one end, after ``order - 1`` begins."""

    def __init__(self, docs: pa.Table | pa.RecordBatch, order: int, learns: Callable[[int | None], bool]):
        hashes, offsets = word_hashes(docs["text"].to_pylist(), FOLD_CASE)
        n = len(docs)
        self.sizes = np.diff(offsets) + 1
        starts = np.concatenate(([0], np.cumsum(self.sizes + order - 1)))
        self.row = np.full(starts[-1], BEGIN, np.uint64)
        self.doc = np.repeat(np.arange(n), self.sizes)
        #: Places of the real tokens in ``row``.
        self.at = np.arange(len(self.doc)) + (self.doc + 1) * (order - 1)
        words = np.ones(len(self.at), bool)
        words[np.cumsum(self.sizes) - 1] = False
        self.row[self.at[words]], self.row[self.at[~words]] = hashes, END
        self.learnt = np.array([learns(i) for i in docs["doc_id"].to_pylist()], bool)[self.doc]

    def ngrams(self, level: int) -> np.ndarray:
        """A hash of every token and the ``level - 1`` tokens before it."""
        found = self.row[self.at]
        for k in range(1, level):
            found = mix(found * np.uint64(3) + self.row[self.at - k])
        return found


class _Phrases:
    """The distinct n-grams of a chunk, and under each the distinct tokens found before it.

    With the token before, an n-gram is one of the next length. Both lengths are thus counted
    together, for little more than the space of one.
    """

    def __init__(self, tokens: _Tokens, level: int, order: int):
        found = tokens.ngrams(level)
        self.keys, self.phrase = np.unique(found & _PHRASE if level > 1 else found, return_inverse=True)
        #: For every token, its place in ``keys`` (``phrase``) and in ``before`` (``longer``).
        self.longer = self.phrase
        self.sizes, self.before = np.ones(len(self.keys), np.uint64), np.zeros(len(self.keys), np.uint64)
        if 1 < level < order:
            word = tokens.row[tokens.at - level] >> np.uint64(20) & _WORD
            both, self.longer = np.unique(self.phrase.astype(np.uint64) << _WORD_BITS | word, return_inverse=True)
            self.before = both & _WORD
            self.sizes = np.bincount((both >> _WORD_BITS).astype(np.int64)).astype(np.uint64)

    def ask(self, level: int, chunk: int, learnt: np.ndarray, buckets: int) -> pa.Table:
        """One row for each part of the trie. All parts are asked for words, since each tells its share of the vocabulary."""
        counts = np.bincount(self.longer, learnt, len(self.before)).astype(np.uint64)
        cuts = range_cuts(self.keys, buckets)
        ends = np.concatenate(([0], np.cumsum(self.sizes, dtype=np.int64)))[cuts]
        to = np.arange(buckets) if level == 1 else np.flatnonzero(np.diff(cuts))
        short = lambda x: [pack(x[cuts[b]:cuts[b + 1]]) for b in to]
        long = lambda x: [pack(x[ends[b]:ends[b + 1]]) for b in to]
        return table(_ASKED, np.full(len(to), level), to, np.full(len(to), chunk),
                     [pack_sorted(self.keys[cuts[b]:cuts[b + 1]]) for b in to], short(self.sizes), long(self.before), long(counts))


def _answer(asked: pa.Table) -> pa.Table:
    """Build the part of the trie that these n-grams form, and look up every request in it."""
    columns = {name: [unpack(x) for x in asked[name].to_pylist()] for name in ("sizes", "before", "counts")}
    sizes, before, counts = (np.concatenate(c) for c in columns.values())
    parts = [unpack_sorted(k) for k in asked["keys"].to_pylist()]
    keys = np.concatenate(parts)
    distinct, which = np.unique(keys, return_inverse=True)
    learnt = np.flatnonzero(counts)
    both = (np.repeat(which, sizes.astype(np.int64)).astype(np.uint64) << _WORD_BITS | before)[learnt]
    order = np.argsort(both)
    both = both[order]
    heads = np.flatnonzero(np.diff(both, prepend=~both[:1]))
    sums = np.add.reduceat(counts[learnt[order]], heads) if len(heads) else counts[:0]
    trie = TrieLevel(distinct[(both[heads] >> _WORD_BITS).astype(np.int64)], both[heads] & _WORD, sums)
    totals, found = trie.find(keys, sizes.astype(np.int64), before)

    def split(values: np.ndarray, like: list[np.ndarray]) -> list[bytes]:
        return [pack(v) for v in np.split(values, np.cumsum([len(x) for x in like])[:-1])]

    n = len(asked)
    return table(_TOLD, asked["chunk"], asked["level"], asked["bucket"], np.full(n, int(trie.totals.sum())),
                 np.full(n, len(trie.totals)), split(totals, parts), split(found, columns["before"]))


def _estimate(count: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Log10 probabilities of tokens seen ``count`` times after a context seen ``context`` times.

    ``shorter`` holds the estimates after the shorter context. What was seen in training is
    rounded to the model's one byte.
    """
    seen = 2 ** (np.rint(_COUNT_STEPS * np.log2(context + 1.0)) / _COUNT_STEPS) - 1
    p = (count + PRIOR * 10 ** log10_of(quantise(10**shorter))) / (seen + PRIOR)
    return np.where(count > 0, log10_of(quantise(p)), shorter + np.log10(PRIOR / (context + PRIOR)))


def _packed(rows: DataFrame) -> DataFrame:
    """The documents of each batch that belong to one chunk as one compressed value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch["chunk"]))
            chunks, starts = np.unique(batch["chunk"].to_numpy(), return_index=True)
            docs, out = batch.select(["doc_id", "text"]), []
            for lo, hi in zip(starts, [*starts[1:], len(batch)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, docs.schema, options=options) as stream:
                    stream.write_batch(docs.slice(lo, hi - lo))
                out.append(sink.getvalue().to_pybytes())
            yield from table("chunk long, docs binary", chunks, out).to_batches()

    return rows.mapInArrow(run, "chunk long, docs binary")


def _unpacked(rows: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(d).read_all() for d in rows["docs"].to_pylist()])


def score_documents(docs: DataFrame, order: int = 2, learns: Callable[[int | None], bool] = lambda _id: True,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of ``order``-grams learnt from the same table.

    ``learns`` tells from a document's id whether to learn from it. Tokens are
    words, A-Z folded to lower case, and one end per text. A word's estimate after a context
    is its share there, smoothed by the estimate after the shorter context; single words
    start from add-one counts. Returns one row per input row: doc_id, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (single words only) and score. Null and empty
    texts hold only the end. With nothing to learn from all tokens are equally unlikely.
    Other columns are ignored.
    """
    chunks = Chunks(docs, id_col, text_col, larger=2)
    # Dealt by id and text, so that rows without an id do not meet in one chunk.
    chunks.rows = _packed(chunks.rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks.count)).cast("long")))
    buckets = chunks.buckets
    levels = [1, *range(2, order + 1, 2)]

    def ask(rows: pa.Table) -> pa.Table:
        tokens = _Tokens(_unpacked(rows), max(order, 2), learns)
        return pa.concat_tables([_Phrases(tokens, k, order).ask(k, rows["chunk"][0].as_py(), tokens.learnt, buckets) for k in levels])

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        docs = _unpacked(rows)
        tokens = _Tokens(docs, max(order, 2), learns)
        #: How often the n-gram that ends at each token was seen in training, by its length.
        seen = {}
        for k in levels:
            phrases, found = _Phrases(tokens, k, order), told.filter(pc.field("level") == k).sort_by("bucket")
            join = lambda name: np.concatenate([unpack(x) for x in found[name].to_pylist()])
            seen[k] = join("totals")[phrases.phrase]
            if 1 < k < order:
                seen[k + 1] = join("counts")[phrases.longer]
        words = told.filter(pc.field("level") == 1)
        train_tokens, kinds = (pc.sum(words[c]).as_py() for c in ("tokens", "kinds"))
        base = log10 = np.log10((seen[1] + 1.0) / float(train_tokens + kinds + 1))
        first, ends = tokens.row[tokens.at - 1] == BEGIN, seen[1][tokens.row[tokens.at] == END][0]
        for k in range(2, order + 1):
            # The shorter n-gram that ends at the token before is the context. Each text begins after an end.
            context = np.where(first, ends, np.concatenate((seen[1][:1], seen[k - 1][:-1])))
            log10 = _estimate(seen[k], context, log10)
        sums = lambda x: np.bincount(tokens.doc, x, len(docs))
        return table(schema, docs["doc_id"], tokens.sizes, sums(seen[1] > 0).astype(np.int64), np.full(len(docs), train_tokens),
                     sums(base), sums(log10))

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    asked = chunks.rows.groupBy("chunk").applyInArrow(ask, _ASKED)
    return chunks.with_answers(asked.groupBy("level", "bucket").applyInArrow(_answer, _TOLD), score, schema)
