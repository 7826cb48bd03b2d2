"""Repeat removal compared with a plain set of all 50-byte strings of earlier documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from tradelake.llm import suffixes
from tradelake.llm.suffixes import Runs, without_repeats


def plain_cuts(rows):
    """What is left of every text, and how many spans went, by looking up each string."""
    rows = list(rows)
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    firsts = {}
    for number, text in order:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            firsts.setdefault(data[i : i + 50], number)
    for number, text in rows:
        data = (text or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - 49):
            first = firsts[data[i : i + 50]]
            if first is not None and (number is None or first < number):
                removed[i : i + 50] = [True] * 50
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        yield number, len(data), sum(removed), spans, bytes(b for b, r in zip(data, removed) if not r)


def test_cuts_equal_brute_force(spark):
    draw = random.Random(8)
    words = ["the", "of", "river", "stone", "é", "漢字", "a", "\n", "for"]

    def prose(count):
        return " ".join(draw.choice(words) + draw.choice(["", "", "ing", "s", str(draw.randint(0, 99))]) for _ in range(count))

    shared = [prose(n) for n in (8, 9, 10, 12, 20, 60, 300)] + ["For " * 40, "x" * 49, "y" * 50, "ab" * 60]
    texts = [None, "", "short", *shared, shared[5], shared[5] + "!", "-" + shared[4][5:]]
    for _ in range(150):
        texts.append("".join(prose(draw.randint(0, 20)) + draw.choice(shared)[draw.choice([0, 0, 3]) :] for _ in range(draw.randint(1, 4))))
    rows = list(zip(draw.sample(range(1000), len(texts)), texts)) + [(None, shared[6]), (None, prose(30)), (None, texts[30])]
    rows += [rows[40], (rows[41][0], rows[42][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(plain_cuts(rows), key=str)
    assert without_repeats(docs.limit(0)).count() == 0


def test_common_phrases_are_spread_over_buckets(spark, monkeypatch):
    draw = random.Random(10)
    phrase = "a phrase of 45 bytes that is in all documents"
    texts = [f"{draw.randbytes(20).hex()} {phrase}{draw.randbytes(20).hex()}" for _ in range(300)]
    texts += ["=" * 30 + t[30:] for t in texts[:20]] + texts[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    binary = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    assert len(suffixes._common_anchors(binary, 1)) > 0
    monkeypatch.setattr(suffixes, "_BUCKET_BYTES", 4096)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()]
    assert sorted(got) == sorted(plain_cuts(enumerate(texts)))


def test_long_texts_are_cut_across_pieces(spark):
    draw = random.Random(9)
    long = "".join(draw.choices("abcdfgh", k=2_300_000))
    docs = spark.createDataFrame([(1, long), (2, "new" + long[500_000:1_900_000] + "end")], "doc_id long, text string")
    rows = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert (rows[1].n_removed, rows[2].n_removed, rows[2].n_spans) == (0, 1_400_000, 1)
    assert bytes(rows[2].kept) == b"newend"


def test_different_texts_with_equal_first_hashes_stay(spark):
    # Made-up strings, searched for because their first 64-bit hashes are equal.
    one = "czmkshxkqrgrigsqehfcwwipdrcqculbmtcwwaighihqhmduab"
    two = "hposwjjrieoqltulkjigyjlwtkrosaztkoilfsfmbeykdduqab"
    texts = [one, two, "-" + one[1:], "-" + two[1:]]
    assert len({int(Runs(np.frombuffer(t.encode(), dtype=np.uint8)).texts[0]) for t in texts}) == 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for parts in (1, 4):
        assert [r.n_removed for r in without_repeats(docs.repartition(parts)).collect()] == [0] * 4
