"""Benchmark hits compared with a brute-force search for every window in every document."""

import random
import re

from tradelake.llm.decontamination import build_index, item_windows, look_up, rarest_terms, with_benchmark_hits


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain_hits(text, items):
    words, covered, found = plain_words(text), set(), set()
    for item, item_text in items:
        terms = plain_words(item_text)
        size = min(10, len(terms))
        for begin in range(len(terms) - size + 1 if terms else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == terms[begin : begin + size]:
                    covered.update(range(start, start + size))
                    found.add(item)
    return len(words), len(covered), sorted(str(i) for i in found if i is not None)


def test_hits_equal_brute_force(spark):
    draw = random.Random(6)
    vocabulary = ["the", "of", "And", "É", "river1", "stone", "x"] + [f"w{i}" for i in range(40)]
    items = [(i, " ".join(draw.choices(vocabulary, k=k))) for i, k in enumerate([1, 2, 3, 9, 10, 11, 25, 30, 30, 40])]
    items += [(10, items[6][1]), (11, None), (12, "!?"), (None, "only here"), (2, "the the the")]
    texts = [None, "", "...", "only, HERE!", "the the the the", "word " * 30_000 + items[7][1]]
    for _ in range(60):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 30))) for _ in range(3)]
        planted = plain_words(draw.choice(items[:10])[1])
        begin = draw.randint(0, len(planted) // 2)
        parts.insert(1, ", ".join(planted[begin : begin + draw.randint(5, 30)]).upper())
        texts.append("\n".join(parts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(8, "other", 0), (None, texts[9], 0)], "doc_id long, text string, n_words int")
    given = spark.createDataFrame(items, "item_id long, text string")
    found = with_benchmark_hits(docs, given).collect()
    rows = [(r.doc_id, r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits["items"]) for r in found]
    want = [(i, *plain_hits(t, items)) for i, t in [*enumerate(texts), (8, "other"), (None, texts[9])]]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert with_benchmark_hits(docs, given.limit(0)).where("benchmark_hits.n_hit > 0").count() == 0
    assert with_benchmark_hits(docs.limit(0), given).count() == 0


def test_proximity_matches(spark):
    phrase = "rare1 common common common common common common common common rare2"
    texts = ["common " * 50 + phrase, phrase.replace("common rare2", "common common rare2"), "rare1 rare2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    windows = item_windows(spark.createDataFrame([(1, phrase)], "item_id long, text string"))
    anchors = rarest_terms(windows, docs)
    near = look_up(build_index(docs, anchors), anchors, slop=2).collect()
    assert sorted((r.doc_id, r.gap) for r in near) == [(0, 0), (1, 1)]


def test_edited_passages_are_near_matches(spark):
    draw = random.Random(3)
    words = [f"w{n}" for n in range(300)]
    passage = draw.sample(words, 10)
    changed, longer, shorter, swapped = passage.copy(), passage.copy(), passage.copy(), passage.copy()
    changed[4] = "other"
    longer.insert(5, "more")
    del shorter[5]
    swapped[3:5] = swapped[4], swapped[3]
    texts = [passage, changed, longer, shorter, swapped, passage[:5], passage[3:6] * 9, passage[:5] + ["x"] * 5 + passage[5:]]
    texts = [" ".join(draw.choices(words, k=20) + text + draw.choices(words, k=20)) for text in texts] + [" ".join(changed), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_benchmark_hits(docs, spark.createDataFrame([(5, " ".join(passage))], "item_id long, text string"))
    got = {r.doc_id: (r.benchmark_hits["items"], r.benchmark_hits.near_items) for r in found.collect()}
    assert got[0] == (["5"], [])
    assert {n: got[n] for n in range(1, 10)} == {n: ([], ["5"] if n in (1, 2, 3, 4, 8) else []) for n in range(1, 10)}
