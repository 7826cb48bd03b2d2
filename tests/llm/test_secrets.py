"""Secret scanning compared with plain regular expressions. All credentials here are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from tradelake.llm.secrets import BASE_KINDS, RULES, _matches, find_secrets, redact

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PIECES = ["password", "Passwd", "secret", "TOKEN", "api_key", "apikey", "_", '"', "'", " ", ":", "=", "AKIA"]
PIECES += ["A1B2C3D4E5", "abc", "0123456789abcdef", "deadbeef", "é", "漢", "\n", "-", "tok", "en", "s", "<"]


def expected(text):
    """Base secrets as (start, kind number, end), by one regular expression per kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_equal_regular_expressions(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 25))) for _ in range(3000)]
    texts += [None, "", "x" * 300_000 + " token=abcdefgh", "token=token:abcdefgh", "password = 'hunter2hunter2'"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", find_secrets("text").alias("spans")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = [(s.start, BASE_KINDS.index(s.kind), s.end) for s in row.spans if s.kind in BASE_KINDS]
        assert got == expected(texts[row.doc_id] or ""), texts[row.doc_id]


def test_long_runs_take_linear_time():
    header = "-----BEGIN PRIVATE KEY-----"
    texts = ["0123456789abcdef" * 65_536, "token=" * 100_000, f"{header} " * 20_000, "password " * 100_000 + "AKIA" * 100_000]
    texts += ["deadbeef" * 3000 + " " + "api_key" * 20_000 + "=" + "a" * 200_000]
    for text in texts:
        begun = time.process_time()
        got = [found for found in _matches(text.encode(), RULES) if found[1] < len(BASE_KINDS)]
        assert time.process_time() - begun < 20
        assert sorted(got) == expected(text)


def test_redaction_covers_overlapping_spans(spark):
    text = "é key: token=0123456789abcdef01234567 end"
    docs = spark.createDataFrame([(text,), ("clean text",), (None,)], "text string")
    made = docs.select(redact(F.col("text"), find_secrets("text")).alias("text"))
    assert [r.text for r in made.collect()] == ["é key: [assign] end", "clean text", None]


def test_private_keys_are_masked_whole(spark):
    # Made-up key material.
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"
    lines = "\n".join(["MIIEabc+/" * 7] * 4 + ["Qx=="])
    texts = {
        f"a {first}\n{lines}\n{last} b": "a [private_key] b",
        f"a {first}\r\n{fields}{lines}\r\n{last}\nb": "a [private_key]\nb",
        f"a '{first}\n{lines}\n{last}\n'".replace("\n", "\\n"): "a '[private_key]\\n'",
        f"a {first}\n{fields}{lines}\n\n(cut off)": "a [private_key]\n\n(cut off)",
        f"a {first} begins a key.\nThe rest": "a [private_key] begins a key.\nThe rest",
        f"{first}\n{lines}\n{first}\n{lines}\n{last}": "[private_key]\n[private_key]",
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    made = docs.select("text", redact(F.col("text"), find_secrets("text")).alias("masked"))
    assert {r.text: r.masked for r in made.collect()} == texts
