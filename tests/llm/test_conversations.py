"""Conversation repair compared with a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random

from tradelake.llm.conversations import SPACE, audit_and_digest, audit_conversations, repair_conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def place(turn):
    """What turns are ordered by."""
    number, role, text = turn
    return number is not None, number or 0, role, text[:32], hashlib.md5(text.encode()).hexdigest()


def plain_repair(turns):
    """Faults, cost, edits and repaired turns of one conversation, by keeping the best way to every state."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=place)
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, "", ())}
    for (_, role, text), fault in [*zip(turns, faults), ((None, "", ""), None)]:
        for _ in range(3):  # no cheapest way inserts more often in one place
            for state, (cost, edits, made) in list(best.items()):
                free = "a" if state == "u" else "u"
                way = (cost + 5, edits + "I", (*made, (NAMES[free], "")))
                best[free] = min(best.get(free, way), way)
        if fault is None:
            break
        after = {}

        def reach(state, way):
            after[state] = min(after.get(state, way), way)

        for state, (cost, edits, made) in best.items():
            reach(state, (cost + 2, edits + "D", made))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                free = "a" if state == "u" else "u"
                reach(free, (cost + 1, edits + "R", (*made, (NAMES[free], text))))
                if (state, role[:1]) in NEXT:
                    reach(NEXT[state, role[:1]], (cost, edits + "K", (*made, (role, text))))
        best = after
    cost, edits, made = min(best[state] for state in ("", "a") if state in best)
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, list(made)


def some_turns(draw, count):
    texts = ["Yes.", "No!", "Why?", "cut of", " \n", "", None, "Two. \t", "End. ", "x" * 40 + "a.", "x" * 40 + "b."]
    texts += [f"Number {n}." for n in range(60)] * 2
    roles = ["user", "assistant"] * 8 + ["system", "tool", None, "", "assistant", "user"]
    return [(draw.choice([n, n, n, n + 1, None]), draw.choice(roles), draw.choice(texts)) for n in range(count)]


def check(spark, conversations):
    rows = [(key, *turn, "x") for key, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    audits = audit_conversations(turns)
    repaired = {}
    for row in repair_conversations(turns, audits).orderBy("conv_id", "place").collect():
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    got = {r.conv_id: r for r in audit_and_digest(turns).collect()}
    assert got.keys() == conversations.keys()
    for key, turns in conversations.items():
        *want, made = plain_repair(turns)
        assert list(got[key])[1:-1] == want, key
        assert repaired.get(key, []) == made
        assert got[key].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()


def test_repairs_equal_plain_search(spark):
    draw = random.Random(3)
    conversations = {n: some_turns(draw, draw.randint(1, 14)) for n in range(400)}
    conversations[None] = some_turns(draw, 9)
    check(spark, conversations)


def test_long_conversations_are_repaired_in_parts(spark):
    draw = random.Random(4)
    conversations = {n: some_turns(draw, 3) for n in range(20)} | {7: some_turns(draw, 1500), 8: some_turns(draw, 400)}
    check(spark, conversations)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_and_digest(turns).collect() == []
