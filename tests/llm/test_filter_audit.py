"""The audit of filters compared with applying them one after another in every order."""

import random
import re
from itertools import permutations

from tradelake.llm.filter_audit import filter_audit_of_documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def failures(doc_id, text, firsts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    upper = len(re.findall("[A-Z]", text))
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * upper > 5 * len(text)}
    first = firsts[text]
    return found | {"D": bool(re.search(r"[#$%&*|]", text)), "E": first is not None and (doc_id is None or first < doc_id)}


def plain_audit(docs, labels):
    """Apply the filters in every order, document by document."""
    firsts = {}
    for doc_id, text, _ in docs:
        known = firsts.get(text or "")
        firsts[text or ""] = doc_id if known is None else known if doc_id is None else min(known, doc_id)
    parts, expected = {}, {}
    for doc_id, text, source in docs:
        parts.setdefault(source or "", []).append((failures(doc_id, text or "", firsts), *labels.get(doc_id, (0, 0))))
    for part, rows in parts.items():
        totals = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                totals[name] += len(gone)
                fails = [r for r in rows if r[0][name]]
                alone = sum(sum(r[0].values()) == 1 for r in fails)
                lost = (sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone))
                steps.append((part, "".join(order), step, name, (len(left), len(gone), len(fails) - len(gone), alone, *lost)))
        for *key, name, values in steps:
            expected[tuple(key)] = (*values, totals[name])
    return expected


def test_audit_equals_filters_applied_in_turn(spark, tmp_path):
    draw = random.Random(6)
    words = ["the", "river", "Stone", "UPPER", "é", "漢字", "a", "b\n", "$", "c\t\x0b", "\x85", " "] + [f"w{n}" for n in range(90)]
    texts = [None, "", " \n", *(" ".join(draw.choices(words, k=draw.choice([3, 49, 50, 60, 70]))) for _ in range(60))]
    docs = [(n, draw.choice(texts), draw.choice(["one", "two", "", None])) for n in range(150)]
    docs += [docs[5], (None, docs[9][1], "two"), (None, docs[9][1], None), (12, "not so $ here", "one")]
    labels = {n: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for n in range(0, 150, 3)}
    rows = [(i, t, "en", s, 0) for i, t, s in docs]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *l) for i, l in labels.items()], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit_of_documents(spark, str(tmp_path))
    assert found.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    assert got == plain_audit(docs, labels)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit_of_documents(spark, str(tmp_path)).collect() == []
