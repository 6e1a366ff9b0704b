"""Exact duplicates, conversation repair and ranked search against brute-force versions.

All texts and chat turns are made up for the tests.
"""

import hashlib
import heapq
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardflow.llm import ranked_search
from cardflow.llm.chat_repair import apply_repair, plan_repair, repair_conversations
from cardflow.llm.exact_dedup import exact_duplicates, sha256
from cardflow.llm.ranked_search import rank_documents

SCHEMA = "doc_id long, text string, row string, digest string"


def documents(spark, rows, parts=4):
    return spark.createDataFrame([(i, t, "other", "other") for i, t in rows], SCHEMA).repartition(parts)


# --- exact duplicates

def copies():
    rng = random.Random(4)
    texts = ["a b c", "abc", "a\tb\nc ", "", None, " \x0b", "x y", "é ü", "a" * 9000, "A b c"]
    return [(i, t) for i, t in enumerate(rng.choices(texts, k=300))] + [(7, "abc"), (7, "abc"), (None, "a  b  c"), (None, "solo"), (None, "solo")]


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text) % 3], ids=["sha256", "clashing"])
def test_equal_texts_share_one_row(spark, tmp_path, digest):
    rows = copies()
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    got = exact_duplicates(spark.read.parquet(f"{tmp_path}/docs"), digest=digest).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    expected = Counter((None if n else i, None if min(g)[1] else min(g)[2], len(g)) for g in groups.values() for _, n, i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    if digest is sha256:
        assert {r.digest for r in kept} == {hashlib.sha256(t.encode()).hexdigest() for t in groups}


def test_no_documents_no_duplicates(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


# --- conversation repair

def cheapest(initials, faults):
    """All edit strings in order of cost and letters, until one makes a legal conversation."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(initials) and last in ("", "a"):
            return cost, edits
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", i, role))
        if i < len(initials):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                stays = cost + 3 * (faults[i] == "truncated")
                fits = initials[i] == role
                heapq.heappush(heap, (stays + 3 * (not fits), edits + ("K" if fits else "R"), i + 1, role))
                if not last and initials[i] == "s":
                    heapq.heappush(heap, (stays, edits + "K", i + 1, "s"))


def test_cheapest_repair_equals_brute_force():
    rng = random.Random(5)
    names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    for _ in range(1500):
        initials = "".join(rng.choices("suauat", k=rng.randrange(10)))
        faults = rng.choices(["", "", "", "blank", "duplicate", "truncated"], k=len(initials))
        roles = [names[c] for c in initials]
        cost, edits = plan_repair(roles, faults)
        assert (cost, edits) == cheapest(initials, faults), (initials, faults)
        repaired = "".join(t["role"][0] for t in apply_repair([(r, "") for r in roles], edits))
        assert re.fullmatch("(s?(ua)+)?", repaired)


def test_long_conversation_is_repaired():
    roles = ["user", "assistant"] * 400
    del roles[501], roles[100]
    assert plan_repair(roles, [""] * len(roles)) == (6, "K" * 100 + "I" + "K" * 400 + "I" + "K" * 298)


def test_conversations_are_counted_and_repaired(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"), (2, None, None, None), (2, 5, "user", "So?"),
            (None, 1, "system", "Be brief."), (None, 2, "assistant", "Hello!")]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    one, two, nameless = got[1], got[2], got[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 7, "KDK")
    assert [tuple(t) for t in one.turns] == [("user", "Hi."), ("assistant", "Yes")]
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit) == (0, 1, 1, 7, "DKI")
    assert [tuple(t) for t in nameless.turns] == [("system", "Be brief."), ("user", ""), ("assistant", "Hello!")]
    assert repair_conversations(turns.limit(0)).collect() == []


# --- ranked search

def scored(docs, items, k):
    """Scores of all pairs."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(terms(t))) for i, t in docs]
    filled, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    wanted = defaultdict(set)
    for name, text in items:
        wanted[name] |= set(terms(text))
    out = set()
    for name, words in wanted.items():
        found = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in words if bag[t])
            if score > 0:
                found.append((-score, i is None, i))
        out |= {(name, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("block_terms", [20_000, 40])
def test_ranked_search_equals_scoring_all_pairs(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "BLOCK_VALUES", 100 * block_terms)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)] + ["É", "Über", "X9"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(900)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(5, docs[5][1]), (3000, None), (3001, " .,"), (None, docs[7][1]), (3002, text(4000))]
    items = [(f"q{i}", text(12)) for i in range(25)] + [("q0", "W3, é"), (None, "w1"), ("none", None), ("unknown", "zzz")]
    queries = spark.createDataFrame([(*q, 1) for q in items], "item_id string, text string, score int")
    got = rank_documents(documents(spark, docs), queries, k=20).collect()
    assert {tuple(r) for r in got} == scored(docs, items, 20)


def test_search_without_documents_or_items(spark):
    one = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert rank_documents(documents(spark, []), one).collect() == []
    assert rank_documents(documents(spark, [(1, "a")]), one.limit(0)).collect() == []
