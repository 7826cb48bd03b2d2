"""SimHash near-duplicates compared with a brute-force search over all pairs."""

import random
import re

import xxhash

from tradelake.llm.simhash import near_duplicate_groups, near_links
from tradelake.operators.components import linked_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of two bits or fewer, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "One", "two words", "É é", "a b c"]
    for _ in range(25):
        words = [draw.choice("the of and river stone cloud light paper seven") + str(draw.randint(0, 60)) for _ in range(150)]
        for _ in range(draw.randint(1, 6)):
            texts.append(" ".join(words))
            words[draw.randrange(150)] = "changed"
    ids = draw.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, node string")
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    labels = plain_components(prints)
    assert {i: r.component_id for i, r in rows.items()} == labels
    assert len(set(labels.values())) < len(texts) - 20


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_crowded_table_entries_lose_no_link(spark):
    draw = random.Random(4)
    family = [draw.getrandbits(64) for _ in range(3)]
    # Many members of a family share a segment, and chains lead away from it.
    prints = {f ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for f in family for _ in range(150)}
    prints = {p - (1 << 64) if p >> 63 else p for p in prints} | {0, 3, -1, 1 << 40}
    want = plain_components({p: p % (1 << 64) for p in prints})
    smallest = {}
    for p, label in want.items():
        smallest[label] = min(smallest.get(label, p), p)
    nodes = spark.createDataFrame([(p,) for p in prints], "node long")
    for crowded in (1, 10, 1000):
        labels = {r.node: r.label for r in linked_components(near_links(nodes, crowded=crowded)).collect()}
        assert {p: labels.get(p, p) for p in prints} == {p: smallest[want[p]] for p in prints}
