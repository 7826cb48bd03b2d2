"""Quality measures compared with plain Python, and the shrunk host verdicts."""

import random
import re

from tradelake.llm.quality import host_rates, judged


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    counts = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def test_measures_equal_plain_python(spark):
    draw = random.Random(4)
    pieces = ["a", "b", "c", "é#", "漢", " ", "  ", "\t", "\n", "\n\n", "\x0b", "|", "\x1f", " "]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "x", "one two three four five " * 3000, "a b c d e f g h i j k"]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, host int")
    rows = judged(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        if len(texts[row.doc_id] or "") < 5000:
            assert got == plain_measures(texts[row.doc_id]), repr(texts[row.doc_id])
        else:
            assert got[0] == got[4] == 15_000


def test_bad_hosts_lose_their_documents_but_small_ones_are_shrunk(spark):
    good = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    rows = [(f"host{h}", good) for h in range(20) for _ in range(50)]
    rows += [("bad", "too short")] * 95 + [("bad", good)] * 5 + [("new", "too short"), ("new", good), (None, good), (None, "x")]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    result = judged(docs).select("host", "base_failed", "kept").collect()
    assert {(r.host, r.kept) for r in result if not r.base_failed and r.host in ("bad", "new", None)} == {
        ("bad", False),
        ("new", True),
        (None, True),
    }
    assert all(not r.kept for r in result if r.base_failed)
    assert judged(docs.limit(0)).count() == 0
    failing = spark.createDataFrame([("a", True), ("b", True)], "host string, base_failed boolean")
    assert [r.rate for r in host_rates(failing).collect()] == [1.0, 1.0]
