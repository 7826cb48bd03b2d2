"""Repair of conversation structure with the fewest and cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Iterative-deepening A* looks for the edits: a
depth-first search tries them in ASCII order under a growing bound of the cost,
and a table holds the budgets with which a state has failed, so that none is
tried twice. The first accepted path is the cheapest, and the first in ASCII
order among equally cheap ones.

Edits are written as letters: ``K`` keeps a turn, ``R`` gives it the other role
(user or assistant, whichever may follow), ``D`` deletes it and ``I`` inserts an
empty turn. Blank and duplicate turns have to go.

Long conversations are searched in pieces. A piece is solved for every state it
may begin and end in, and the cheapest chain of pieces is the answer; as no
piece's edits begin another's, that chain is also first in ASCII order. Turns are
spread over tasks by conversation and turn, so one conversation may fill many.

Turns are ordered by ``turn`` (nulls first), then by role, the text's beginning and
its digest. A null role or text counts as empty, rows without ``conv_id`` form one conversation, and an empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.ordering import in_ranges
from tradelake.session import checkpoint_dir

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
PIECE = 16

# States of a repaired conversation by its last turn: none, system, user, assistant.
# Each names the state that a kept turn leads to, and the one that a turn of a free
# role leads to.
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_FREE = (2, 2, 3, 2)
_WHOLE = frozenset((0, 3))
_STATES = range(4)


def _least(turn: str) -> int:
    """What a turn costs at least: ``x`` has to go, capitals end unfinished, ``o`` is of another role."""
    return DELETE if turn == "x" or turn.isupper() else REROLE if turn == "o" else 0


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, begin: int, ends: frozenset[int], last: bool) -> tuple[int, str] | None:
    """The cost and edits that lead from the state ``begin`` through ``turns`` to one of ``ends``.

    Only the ``last`` piece of a conversation may insert turns behind its own. None
    if no edits lead there.
    """
    count = len(turns)
    ahead = [0] * (count + 1)
    for place in range(count - 1, -1, -1):
        ahead[place] = ahead[place + 1] + _least(turns[place])
    failed: dict[tuple[int, int], int] = {}

    def search(place: int, state: int, budget: int) -> str | None:
        if place == count and state in ends:
            return ""
        if failed.get((place, state), -1) >= budget:
            return None
        for edit, cost, to, after in moves(place, state):
            if cost + ahead[to] <= budget:
                path = search(to, after, budget - cost)
                if path is not None:
                    return edit + path
        failed[place, state] = budget
        return None

    def moves(place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        turn = turns[place] if place < count else ""
        if turn:
            yield "D", DELETE, place + 1, state
        if turn or last:
            yield "I", INSERT, place, _FREE[state]
        if turn and turn != "x":
            extra = UNFINISHED if turn.isupper() else 0
            if turn.lower() in _KEPT[state]:
                yield "K", extra, place + 1, _KEPT[state][turn.lower()]
            yield "R", extra + REROLE, place + 1, _FREE[state]

    # Deleting every turn and inserting up to two reaches all that can be reached.
    for bound in range(ahead[0], DELETE * count + 2 * INSERT + 1):
        path = search(0, begin, bound)
        if path is not None:
            return bound, path
    return None


def edits_of_part(turns: str, ends: frozenset[int], last: bool) -> dict[int, tuple[int, str]]:
    """For every state a part of a conversation may begin in, its cost and edits up to one of ``ends``."""
    pieces = [turns[i : i + PIECE] for i in range(0, len(turns), PIECE)]
    # Edits are linked lists until the end, so that the chain of pieces is built in linear time.
    best: dict[int, tuple[int, tuple]] = {}
    for number, piece in reversed(list(enumerate(pieces))):
        chains = {}
        for begin in _STATES:
            if number == len(pieces) - 1:
                found = cheapest_edits(piece, begin, ends, last)
                ways = [(found[0], found[1], ())] if found else []
            else:
                tried = ((cheapest_edits(piece, begin, frozenset((end,)), False), rest) for end, rest in best.items())
                ways = [(found[0] + rest[0], found[1], rest[1]) for found, rest in tried if found]
            if ways:
                cost, edits, rest = min(ways, key=lambda way: way[:2])
                chains[begin] = (cost, (edits, rest))
        best = chains
    return {begin: (cost, "".join(_linked(chain))) for begin, (cost, chain) in best.items()}


def _linked(chain: tuple) -> Iterator[str]:
    while chain:
        edits, chain = chain
        yield edits


def _ending(text: Column) -> Column:
    """The last character that is no white space; empty if there is none."""
    return F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)


def _order(text: str = "text") -> list[Column]:
    """What turns of a conversation are ordered by."""
    return [F.col("turn"), F.col("role"), F.substring(text, 1, 32).alias("opening"), F.md5(text).alias("content")]


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


_JUDGED = "conv_id long, part int, turn long, role string, content string, repeated boolean, kind string"


def _judged(turns: DataFrame) -> DataFrame:
    """Every turn without its text, in ranges of the order, with what the search has to know of it.

    The rows of a checkpoint keep their tasks, so that a part of a conversation
    stays together and in order.
    """
    checkpoint_dir(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    end = _ending(F.col("text"))
    kind = F.when(end == "", "x").when(end.isin(".", "!", "?"), role).otherwise(F.upper(role))
    rows = _plain(turns).select("conv_id", *_order(), kind.alias("kind"))
    several = rows.groupBy("conv_id", "role", "content").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
    several = several.where("n > 1").select(F.struct("conv_id", "role", "content").alias("same"), "first")
    rows = rows.join(several, F.struct("conv_id", "role", "content") == F.col("same"), "left")
    rows = rows.withColumn("repeated", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))).drop("same", "first")
    order = ["conv_id", "turn", "role", "opening", "content"]
    placed = in_ranges(rows, order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    return placed.select("conv_id", "part", "turn", "role", "content", "repeated", "kind").checkpoint()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, list[tuple]]]:
    """The turns of every conversation in a task, as (turn, role, content, repeated, kind)."""
    key, rows = None, []
    for batch in batches:
        conv, part, *rest = (column.to_pylist() for column in batch.columns)
        for conv_id, number, row in zip(conv, part, zip(*rest, strict=True), strict=True):
            if rows and (conv_id, number) != key:
                yield *key, rows
                rows = []
            key = (conv_id, number)
            rows.append(row)
    if rows:
        yield *key, rows


def _faults(rows: list[tuple]) -> tuple[str, str, int]:
    """The turns as the search takes them, their roles, and how many are duplicates.

    A duplicate has the role and text of an earlier turn. Turns that also share
    their number stand side by side.
    """
    kinds, duplicates, before = [], 0, None
    for turn, role, content, repeated, kind in rows:
        same = (turn, role, content)
        if kind != "x" and (repeated or same == before):
            duplicates += 1
            kind = "x"
        kinds.append(kind)
        before = same
    return "".join(kinds), "".join(role[:1] or "-" for _, role, *_ in rows), duplicates


_WAYS = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "part", "begin", "end", "cost", "place", "turn")] + [("role", pa.string())]
)


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part of a long conversation costs from every state to every other.

    ``place`` orders the edits that begin in one state by ASCII. The part's last turn
    number and role are told for the part after it. An ``end`` of -1 stands for the
    end of the conversation.
    """
    for conv_id, part, rows in _parts(batches):
        kinds, roles, _ = _faults(rows)
        ways = {end: edits_of_part(kinds, frozenset((end,)), False) for end in _STATES}
        ways[-1] = edits_of_part(kinds, _WHOLE, True)
        told = []
        for begin in _STATES:
            places = sorted((found[begin][1], end) for end, found in ways.items() if begin in found)
            for place, (_, end) in enumerate(places):
                told.append((conv_id, part, begin, end, ways[end][begin][0], place, rows[-1][0], roles[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*told, strict=True), _WAYS.types, strict=True)], schema=_WAYS)


def _chosen(ways: list[tuple]) -> dict[tuple, tuple]:
    """For every part of the long conversations the states it begins and ends in and the turn before it."""
    parts: dict[int | None, dict[int, list[tuple]]] = {}
    for conv_id, part, *way in ways:
        parts.setdefault(conv_id, {}).setdefault(part, []).append(tuple(way))
    chosen = {}
    for conv_id, found in parts.items():
        order = sorted(found)
        costs, steps = {-1: 0}, []
        for part in reversed(order):
            tried = [(begin, cost + costs[end], place, end) for begin, end, cost, place, *_ in found[part] if end in costs]
            best = {begin: min(way[1:] for way in tried if way[0] == begin) for begin in {way[0] for way in tried}}
            costs, steps = {begin: way[0] for begin, way in best.items()}, [best, *steps]
        state, before = 0, None
        for part, best in zip(order, steps, strict=True):
            end = best[state][2]
            chosen[conv_id, part] = (state, end, before)
            state, before = end, found[part][0][4:]
    return chosen


_AUDITED = "conv_id long, part int, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
_LEGAL = {"su", "ua", "au"}


def _audit(chosen: dict[tuple, tuple]):
    """Finds the edits of every part of a conversation."""

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, part, rows in _parts(batches):
            begin, end, before = chosen.get((conv_id, part), (0, -1, None))
            kinds, roles, duplicates = _faults(rows)
            cost, edits = edits_of_part(kinds, _WHOLE if end < 0 else frozenset((end,)), end < 0)[begin]
            turns = {row[0] for row in rows} - {None}
            known = bool(before) and before[0] in turns
            roles = (before[1] if before else "") + roles
            illegal = sum(roles[i : i + 2] not in _LEGAL for i in range(len(roles) - 1))
            truncated = sum(kind.isupper() for kind in kinds)
            counts = (kinds.count("x") - duplicates, duplicates, truncated, illegal, cost)
            found.append((conv_id, part, min(turns, default=None), max(turns, default=None), len(turns) - known, *counts, edits))
            if len(found) == 10_000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    return audit


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 8, pa.string()]
    names = [field.split()[0] for field in _AUDITED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation in ``turns`` and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Per conversation:
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns
    (each counts for its first fault), ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``, the edits' letters in order.
    """
    judged = _judged(turns)
    # A conversation in several tasks is the last one of a task and the first of a
    # later one, so there are fewer of them than tasks.
    outer = judged.groupBy("part").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last"))
    seen: dict[int | None, int] = {}
    for row in outer.collect():
        for conv_id in {row["first"][0], row["last"][0]}:
            seen[conv_id] = seen.get(conv_id, 0) + 1
    long = [conv_id for conv_id, count in seen.items() if count > 1]
    chosen = {}
    if long:
        within = F.col("conv_id").isin([c for c in long if c is not None])
        within = F.coalesce(within, F.lit(None in long))
        ways = ", ".join(f"{f.name} {'string' if f.name == 'role' else 'long'}" for f in _WAYS)
        chosen = _chosen([tuple(row) for row in judged.where(within).mapInArrow(_ways, ways).collect()])
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    edits = F.array_sort(F.collect_list(F.struct("part", "edits")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0))
    return (
        judged.mapInArrow(_audit(chosen), _AUDITED)
        .groupBy("conv_id")
        .agg(gaps.alias("gaps"), *sums, F.array_join(F.transform(edits, lambda e: e["edits"]), "").alias("audit"))
    )


_REPAIRED = "conv_id long, place long, role string, text string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply to every conversation the edits that stand in front of its turns."""
    edits, at, state, place = "", 0, 0, 0
    for batch in batches:
        made = []

        def add(conv_id: int | None, role: str, text: str) -> None:
            nonlocal place
            made.append((conv_id, place, role, text))
            place += 1

        def insert(conv_id: int | None) -> None:
            nonlocal at, state
            while edits[at : at + 1] == "I":
                at, state = at + 1, _FREE[state]
                add(conv_id, "user" if state == 2 else "assistant", "")

        for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if audit is not None:
                edits, at, state, place = audit, 0, 0, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = _KEPT[state][role[0]]
                elif edit == "R":
                    state = _FREE[state]
                    role = "user" if state == 2 else "assistant"
                if edit != "D":
                    add(conv_id, role, text)
            insert(conv_id)
        columns = zip(*made, strict=True) if made else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "place", "role", "text"]
        )


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits, numbered by ``place`` from 0.

    ``audits`` is what :func:`audit_conversations` returns for ``turns``. A conversation
    is read as a stream by one task, in which its turns stand together and in order.
    """
    rows = _plain(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    together = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited, _REPAIRED)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every conversation, whose turns follow each other."""
    done, key, digest = [], None, None
    for batch in batches:
        for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place == 0:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if len(done) > 10_000:
            yield _digests(done)
            done = []
    if digest:
        done.append((key, digest.hexdigest()))
    yield _digests(done)


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])


def audit_and_digest(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with the digest of its repaired ``role:text`` lines."""
    audits = audit_conversations(turns).checkpoint()
    digests = repair_conversations(turns, audits).mapInArrow(_digested, "conv_id long, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "digested")
    found = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digested")), "left").drop("digested")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
