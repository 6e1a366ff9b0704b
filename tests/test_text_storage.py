"""Text and storage jobs against DuckDB reference SQL, plus round trips."""

import glob
from collections import Counter
import os

import pytest
from cardflow.operators.aggregates import word_count
from cardflow.plans import text


def test_word_count_edges(spark):
    lines = spark.createDataFrame([("a  b",), ("",), ("A a",)], "value string")
    got = {r.word: r["count"] for r in word_count(lines, "value").collect()}
    assert got == {"a": 2, "": 2, "b": 1, "A": 1}


def test_word_count_job_round_trip(spark, scratch):
    src = f"{scratch}/lines"
    os.makedirs(src)
    with open(f"{src}/part.txt", "w", encoding="utf-8") as fh:
        fh.write("sea shells  by\tthe sea\r\nSea é\n\n")
    counts = text.word_count_job(spark, src, f"{scratch}/out", run_id="run-1")
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"sea": 1, "shells": 1, "": 2, "by\tthe": 1, "sea\r": 1, "Sea": 1, "é": 1}
    written = sorted(r.value for r in text.read_lines(spark, f"{scratch}/out/run-1").collect())
    assert written == sorted(repr((word, count)) for word, count in got.items())


def bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())
