"""Groups of documents whose word shingles overlap, by a prefix-filtered Jaccard join.

The join is exact. Shingles are ordered by rarity over the whole corpus. If two sets of
``n`` shingles are similar enough, the first ``n - ceil(t * n) + k`` shingles of both share
at least ``k``. A larger ``k`` means longer prefixes but fewer chance candidates, so every
document picks the ``k`` with the least estimated cost, and a pair is a candidate once it
shares as many prefix shingles as the smaller ``k`` of the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardflow.llm.lookup import REQUESTS, Answers, Chunks, answer, pack_sorted, request, table, unpack_sorted
from cardflow.llm.words import FOLD_CASE, mix, text_of, text_slices, windows, word_hashes
from cardflow.operators.graph import connected_components
from cardflow.session import checkpointed

#: The largest number of shared prefix shingles that is asked of a pair.
MOST_MATCHES = 8
#: Checking one candidate costs about as much as reading this many prefix entries.
CHECK_COST = 20
#: Documents that are compared with as many others at once.
BLOCK_DOCS = 256
#: Shingles are counted by 64 bits. When sets are compared, 48 bits tell them apart.
_KEY_BITS = np.uint64(16)


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and the text each belongs to, in order.

    A text of fewer than ``width`` words has one shingle, the whole of it.
    """
    hashes, offsets = word_hashes(texts, FOLD_CASE)
    keys, starts = windows(hashes, offsets, width)
    owner, sizes = text_of(starts, offsets), np.diff(offsets)
    for n in range(1, width):
        short = np.flatnonzero(sizes == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole + hashes[offsets[short] + k])
        keys, owner = np.concatenate((keys, whole)), np.concatenate((owner, short))
    order = np.argsort(keys, kind="stable")
    again = (np.diff(keys[order]) == 0) & (np.diff(owner[order]) == 0)
    first = np.ones(len(keys), bool)
    first[order[1:][again]] = False
    keys, owner = keys[first], owner[first]
    order = np.argsort(owner, kind="stable")
    return keys[order], owner[order]


def _set_signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    schema = "doc_id long, n long, a long, b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                keys, owner = shingle_sets(part["text"].to_pylist(), width)
                n = np.bincount(owner, minlength=len(part))
                sums = []
                for seed in (1, 2):
                    total = np.concatenate(([0], np.cumsum(mix(keys + np.uint64(seed << 56)), dtype=np.uint64)))
                    ends = np.cumsum(n)
                    sums.append((total[ends] - total[ends - n]).view(np.int64))
                yield from table(schema, part["doc_id"], n, *sums).to_batches()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def _prefix(counts: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """How many shared shingles the prefix takes in, and the matches it asks for.

    ``counts`` are the document counts of the shingles found elsewhere too, rarest first;
    the ``n - len(counts)`` others stand before them in the order and match nothing.
    """
    needed = -(-percent * n // 100)
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    taken = np.maximum(n - needed + matches - (n - len(counts)), 0)
    entries = np.concatenate(([0], np.cumsum(counts - 1)))[taken]
    best = int(np.argmin(entries * (1 + CHECK_COST / matches)))
    return int(taken[best]), int(matches[best])


def _candidates_of(chunks: Chunks, originals: DataFrame, width: int, percent: int) -> DataFrame:
    """Documents that share enough shingles with others to have a partner, with their prefixes."""
    buckets = chunks.buckets
    originals = originals.select(chunks.of(F.col("doc_id")), "doc_id")
    schema = "doc_id long, n long, lone long, matches long, prefix array<long>, shared binary"

    def sets(docs: pa.Table, wanted: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, rows = np.unique(docs["doc_id"].to_numpy(), return_index=True)
        chosen = np.isin(ids, wanted.drop_null().to_numpy())
        keys, owner = shingle_sets(docs["text"].take(pa.array(rows[chosen])).to_pylist(), width)
        return ids[chosen], keys >> _KEY_BITS, owner

    def ask(docs: pa.Table, found: pa.Table) -> pa.Table:
        _, keys, _ = sets(docs, found["doc_id"])
        keys, counts = np.unique(keys << _KEY_BITS, return_counts=True)
        return request(docs["chunk"][0].as_py(), keys, counts.astype(np.uint64), buckets)

    def choose(docs: pa.Table, found: pa.Table) -> pa.Table:
        told = Answers(found.filter(pa.compute.is_valid(found["keys"])))
        ids, keys, owner = sets(docs, found["doc_id"])
        counts = told.total(keys << _KEY_BITS).astype(np.int64)
        ends = np.cumsum(np.bincount(owner, minlength=len(ids)))
        rows = []
        for i, (lo, hi) in enumerate(zip(np.concatenate(([0], ends[:-1])), ends, strict=False)):
            n, shared = int(hi - lo), counts[lo:hi] > 0
            if not n or 100 * int(shared.sum()) < percent * n:
                continue
            own, times = keys[lo:hi][shared], counts[lo:hi][shared]
            order = np.lexsort((own, times))
            taken, matches = _prefix(times[order], n, percent)
            rows.append((ids[i], n, n - len(own), matches, own[order[:taken]].astype(np.int64), pack_sorted(np.sort(own))))
        return table(schema, *(zip(*rows, strict=True) if rows else [[]] * 6))

    shared = answer(chunks.with_answers(originals, ask, REQUESTS), lambda n: n >= 2)
    return chunks.with_answers(originals.unionByName(shared, allowMissingColumns=True), choose, schema)


@F.arrow_udf(LongType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([len(np.intersect1d(unpack_sorted(x.as_py()), unpack_sorted(y.as_py()), assume_unique=True))
                     for x, y in zip(a, b, strict=True)], pa.int64())


def _may_link(percent: int):
    """Bounds that a similar pair x, y keeps: sizes, and shingles that only one of the two has."""
    size, lone = F.col("x.n") + F.col("y.n"), F.col("x.lone") + F.col("y.lone")
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & ((100 + percent) * (size - lone) >= 2 * percent * size))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) that are similar, by comparing their whole sets."""
    left = sets.select(F.col("doc_id").alias("x"), F.col("n").alias("nx"), F.col("shared").alias("sx"))
    right = sets.select(F.col("doc_id").alias("y"), F.col("n").alias("ny"), F.col("shared").alias("sy"))
    return (pairs.join(left, "x").join(right, "y").withColumn("both", _overlap("sx", "sy"))
            .filter((100 + percent) * F.col("both") >= percent * (F.col("nx") + F.col("ny"))).select("x", "y"))


def _links_in_blocks(apart: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs of an ``apart`` document and a member under the same lead.

    Both sides are dealt into blocks of some hundred documents, and each pair of blocks is
    compared in one call. It returns only links that join something new, since groups are all
    that is asked for.
    """
    blocks = lambda rows, name: rows.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias(name))
    plan = blocks(apart, "rows").join(blocks(members, "columns"), "lead")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    parts = ["doc_id", "n", "matches", "prefix", "shared"]
    left = apart.join(plan, "lead").join(sets, "doc_id").select("lead", own("rows").alias("i"), every("columns").alias("j"), *parts)
    right = members.join(plan, "lead").join(sets, "doc_id").select("lead", every("rows").alias("i"), own("columns").alias("j"), *parts)

    def common(wanted: np.ndarray, tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        lo, hi = np.searchsorted(tokens, wanted), np.searchsorted(tokens, wanted, side="right")
        at = np.repeat(lo - np.cumsum(hi - lo) + hi - lo, hi - lo) + np.arange((hi - lo).sum())
        return np.bincount(owner[at], minlength=n)

    def by_token(sets_: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        tokens, owner = np.concatenate(sets_), np.repeat(np.arange(len(sets_)), [len(x) for x in sets_])
        order = np.argsort(tokens)
        return tokens[order], owner[order]

    def compare(xs: pa.Table, ys: pa.Table) -> pa.Table:
        found = []
        if len(xs) and len(ys):
            ids, sizes, matches = (ys[c].to_numpy() for c in ("doc_id", "n", "matches"))
            prefixes = by_token([np.array(p, np.int64) for p in ys["prefix"].to_pylist()])
            whole = by_token([unpack_sorted(x) for x in ys["shared"].to_pylist()])
            group = np.arange(len(ys))
            for x in xs.to_pylist():
                asked = common(np.array(x["prefix"], np.int64), *prefixes, len(ys)) >= np.minimum(matches, x["matches"])
                if asked.any():
                    both = common(unpack_sorted(x["shared"]), *whole, len(ys))
                    linked = asked & ((100 + percent) * both >= percent * (sizes + x["n"])) & (ids != x["doc_id"])
                    joined, first = np.unique(group[linked], return_index=True)
                    found += [(x["doc_id"], y) for y in ids[linked][first].tolist()]
                    group[np.isin(group, joined)] = joined[0] if len(joined) else 0
        return table("x long, y long", *(zip(*found, strict=True) if found else ([], [])))

    # New names set the two sides apart, which come from the same tables.
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    return left.groupBy("lead", "i", "j").cogroup(right.groupBy("lead", "i", "j")).applyInArrow(compare, "x long, y long").distinct()


def _components(links: DataFrame, sets: DataFrame) -> DataFrame:
    found = connected_components(links, "x", "y")
    return sets.select("doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Connected groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Sets hold the distinct runs of ``width`` words, A-Z folded to lower case; a shorter
    text is one run. Returns one row per input row: doc_id, n_shingles and component_id,
    the smallest id that links reach. Null and empty texts have no shingles and link with
    nothing; ids are longs and rows with a null id stay alone, with a null component.
    Repeated rows share their component. Other columns of ``docs`` are ignored.

    Equal sets are reduced to one representative first. Of the rest, each is compared with
    the most typical holder of its rare shingles, which joins large groups of near copies
    at once. Documents that are still apart are then searched in full, in blocks.
    """
    signed = checkpointed(_set_signatures(docs, width, id_col, text_col))
    full = signed.filter("n > 0 and doc_id is not null")
    classes = full.groupBy("n", "a", "b").agg(F.min("doc_id").alias("original"))
    sets = checkpointed(_candidates_of(Chunks(docs, id_col, text_col),
                                       classes.select(F.col("original").alias("doc_id")), width, percent))
    entries = sets.select(F.explode("prefix").alias("token"), "doc_id", "n", "lone", "matches")
    typical = F.struct((F.col("lone") / F.col("n")).alias("share"), "doc_id", "n", "lone")
    lists = entries.groupBy("token").agg(
        F.min(typical).alias("y"), F.min("lone").alias("least_lone"), F.max("n").alias("most"),
        F.count(F.lit(1)).alias("size")).filter("size > 1")
    near = (entries.alias("x").join(lists, "token").filter(F.col("x.doc_id") != F.col("y.doc_id"))
            .filter(_may_link(percent)).select(F.col("x.doc_id").alias("x"), F.col("y.doc_id").alias("y")).distinct())
    links = checkpointed(_links(near, sets, percent))
    part = checkpointed(_components(links, sets))

    # Pairs that are still apart: one of the two is outside the component of the list's typical document.
    lists = lists.join(part.select(F.col("doc_id").alias("lead"), F.col("component").alias("main")),
                       F.col("y.doc_id") == F.col("lead"))
    partner = F.least(F.col("most"), F.floor(100 * F.col("n") / percent)) + F.col("n")
    apart = (entries.join(part, "doc_id").join(lists, "token").filter(F.col("component") != F.col("main"))
             .filter((100 + percent) * (partner - F.col("lone") - F.col("least_lone")) >= 2 * percent * partner)
             .select("lead", "doc_id").distinct())
    members = entries.join(lists, "token").select("lead", "doc_id").distinct()
    more = checkpointed(_links_in_blocks(checkpointed(apart), members, sets, percent))
    whole = _components(links.union(more), sets) if more.take(1) else part
    named = classes.join(whole.withColumnRenamed("doc_id", "original"), "original", "left").select(
        "n", "a", "b", F.coalesce("component", "original").alias("component"))
    return signed.join(named, ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
