"""Similar identities compared with a comparison of all pairs. The names are made up for the test."""

import json
import random
import unicodedata
from itertools import combinations

from pyspark.sql import functions as F

from tests.replay import first_deliveries
from tradelake import jobs
from tradelake.plans.similar import _signatures, similar_identities


def plain_pieces(identity):
    text = unicodedata.normalize("NFKD", identity).lower()
    text = "".join(c for c in text if not c.isspace() and c != "_" and unicodedata.category(c)[0] != "M")
    return {text} - {""} if len(text) < 3 else {text[i : i + 3] for i in range(len(text) - 2)}


def plain_pairs(identities):
    pieces = {i: plain_pieces(i) for i in identities}
    found = {}
    for a, b in combinations(sorted(identities), 2):
        both = len(pieces[a] | pieces[b])
        if both and len(pieces[a] & pieces[b]) * 10 >= both * 7:
            found[a, b] = len(pieces[a] & pieces[b]) / both
    return found


def pairs_of(df):
    rows = df.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {(r.key_a, r.key_b): r.similarity for r in rows}


def test_pairs_equal_a_comparison_of_all(spark):
    draw = random.Random(8)
    names = ["José_José Núñez", "jose_JOSE NUNEZ", "a_b", "A_B", "ab", "__", "_ _", "́", "ﬁ_fi", "x", "abcabcabcabc", "ABC ABC", "漢字_漢字"]
    # Most names begin alike, so their first pieces are very common.
    for _ in range(500):
        name = "common beginning " + "".join(draw.choices("abcd", k=draw.randint(0, 12)))
        names.append(draw.choice([name, name.upper(), name.replace("o", "ö"), name[: draw.randint(1, len(name))], name + "!"]))
    identities = spark.createDataFrame([(n,) for n in sorted(set(names))], "identity string")
    want = plain_pairs(set(names))
    assert len(want) > 1000 and pairs_of(similar_identities(identities)) == want
    assert similar_identities(identities.limit(0)).collect() == []


def test_long_identities_meet(spark):
    draw = random.Random(3)
    names = set()
    for _ in range(12):
        name = "".join(draw.choices("abcdefgh", k=draw.randint(55, 400)))
        names |= {name, name[: len(name) * 9 // 10], name[: len(name) * 6 // 10], name[:30] + "x" + name[31:]}
    identities = spark.createDataFrame([(n,) for n in sorted(names)], "identity string")
    want = plain_pairs(names)
    assert len(want) > 20 and pairs_of(similar_identities(identities)) == want


def test_common_pieces_alone_bring_no_identities_together(spark):
    """All forms hold the same ten pieces and four of their own, so a common one is among their five rarest."""
    forms = [(i, [f"c{k}" for k in range(10)] + [f"r{i}-{k}" for k in range(4)]) for i in range(300)]
    keys = _signatures(spark.createDataFrame(forms, "form long, pieces array<string>")).where("size = other")
    shared = keys.groupBy("key").agg(F.countDistinct("form").alias("n")).where("n > 1")
    assert keys.count() > 0 and shared.count() == 0


def test_customers_of_the_tables(spark, tiny_dir):
    rows = spark.read.parquet(f"{tiny_dir}/customer_docs.parquet").select("username", "name").collect()
    for table in ("doc_feed", "doc_changes"):
        events = first_deliveries([r.asDict() for r in spark.read.parquet(f"{tiny_dir}/{table}.parquet").collect()], "customers")
        rows += [(d["username"], d["name"]) for d in (json.loads(e["body"]) for e in events if e["op"] != "delete")]
    identities = {f"{username}_{name}" for username, name in rows if username and name}
    assert pairs_of(jobs.similar_customers(spark, tiny_dir)) == plain_pairs(identities)
