"""Secret scanning with all rules compiled into one byte automaton.

Every text is read once by a search automaton that holds all rules together;
it says which texts hold the beginning of any secret. Those are walked again
by the anchored form of the same automaton, which gives each rule's leftmost,
longest, non-overlapping matches. Texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.automaton import ByteAutomaton, compile_patterns

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``sign`` is what every match begins with, ``pattern`` says what a match
    takes up, and ``kept`` is the form a match must have to be reported, so that
    a match that is too short still uses up its text.
    """

    kind: str
    sign: bytes
    pattern: bytes
    kept: bytes


_KEY = rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_KINDS = ("assign", "access", "hex")

# A private key takes up everything from its first to its last line. If the last
# line is missing, it takes up the base64 lines, whose first has at least 16
# characters, and the header fields before them. Line breaks may be escaped.
_SPACE = rb"""(?:[\x20\t\r\n"'+>#*,]|\\[nrt])*"""
_BREAK = _SPACE + rb"(?:[\r\n]|\\n)" + _SPACE
_FIELDS = rb"(?:" + _BREAK + rb"(?:Proc-Type|DEK-Info):[\x20A-Za-z0-9,-]+)*"
_LINES = _BREAK + rb"[A-Za-z0-9+/=]{16,}(?:" + _BREAK + rb"[A-Za-z0-9+/=]+)*"
_LAST = rb"(?:-{0,4}[^-\xff])*-----END [A-Z ]*PRIVATE KEY-----"
_PRIVATE = rb"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:" + _LAST + rb"|" + _FIELDS + _LINES + rb")?"

# Credential assignments, access key ids, long hexadecimal runs, private keys
# and tokens of hosted git services.
RULES = (
    Rule("assign", _KEY, _KEY + rb"+", _KEY + rb"{6,}"),
    Rule("access", rb"AKIA", rb"AKIA[A-Z0-9]+", rb"AKIA[A-Z0-9]{16,}"),
    Rule("hex", rb"[0-9a-f]{24}", rb"[0-9a-f]+", rb"[0-9a-f]{24,}"),
    Rule("private_key", rb"-----BEGIN ", _PRIVATE, _PRIVATE),
    Rule("git_token", rb"gh[opsur]_", rb"gh[opsur]_[A-Za-z0-9]+", rb"gh[opsur]_[A-Za-z0-9]{36,}"),
)


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[ByteAutomaton, ByteAutomaton]:
    """The search automaton of the signs and the anchored one of both full forms."""
    search = compile_patterns([rule.sign for rule in rules], search=True)
    anchored = compile_patterns([rule.pattern for rule in rules] + [rule.kept for rule in rules])
    return search, anchored


def _holding(texts: list[bytes], automaton: ByteAutomaton, few: int = 48) -> list[int]:
    """Numbers of the texts in which the search automaton reaches an end.

    All texts of a batch advance together, one byte each per step. When only a
    few long ones are left, each is finished by itself.
    """
    table, width = automaton.table.reshape(-1), automaton.table.shape[1]
    ended = np.array([bool(e) for e in automaton.ends])
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    joined = np.frombuffer(b"".join(texts[i] for i in order).translate(automaton.classes), dtype=np.uint8)
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else lengths
    state = np.ones(len(order), dtype=np.int32)
    counts = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
    step = 0
    for step, active in enumerate(counts):
        if active < few:
            break
        state[:active] = table[state[:active] * width + joined[begins[:active] + step]]
    else:
        step = len(counts)
    rows = automaton.table.tolist()
    for i in range(int(counts[step]) if step < len(counts) else 0):
        at = int(state[i])
        for byte in joined[begins[i] + step : begins[i] + lengths[i]].tobytes():
            at = rows[at][byte]
        state[i] = at
    return [order[i] for i in np.flatnonzero(ended[state])]


@lru_cache(maxsize=4)
def _ahead(rules: tuple[Rule, ...]) -> list[int]:
    """For every state of the anchored automaton the rules that can still end from it, as bits."""
    automaton, count = _compiled(rules)[1], len(rules)
    ahead = np.array([sum({1 << n % count for n in ended}) for ended in automaton.ends])
    before = None
    while before is None or (ahead != before).any():
        before = ahead
        ahead = ahead | np.bitwise_or.reduce(ahead[automaton.table], axis=1)
    return ahead.tolist()


_STRIDE = 1024


def _matches(text: bytes, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every reported match, in bytes.

    A walk ends where only rules go on whose last match covers its start. Long walks
    leave their results at every ``_STRIDE`` bytes for later ones that pass in the
    same state, so the time grows with the text even if matches begin everywhere.
    """
    automaton, ahead, count = _compiled(rules)[1], _ahead(rules), len(rules)
    rows, ends = automaton.table.tolist(), automaton.ends
    data = text.translate(automaton.classes)
    begins = automaton.table[1] != 0
    free, found = [0] * count, []
    known: dict[tuple[int, int], dict[int, int]] = {}
    covered, changes = 0, 0
    for start in np.flatnonzero(begins[np.frombuffer(data, dtype=np.uint8)]).tolist():
        if start >= changes:
            covered = sum(1 << n for n in range(count) if free[n] > start)
            changes = min((end for end in free if end > start), default=len(data))
        at, place, longest, passed = rows[1][data[start]], start + 1, {}, []
        while at and ahead[at] & ~covered:
            for number in ends[at]:
                longest[number] = place
            if place == len(data):
                break
            if place % _STRIDE == 0:
                if (place, at) in known:
                    longest.update(known[place, at])
                    break
                passed.append((place, at))
            at = rows[at][data[place]]
            place += 1
        else:
            passed = passed if not at else []
        for reached in passed:
            known[reached] = {number: end for number, end in longest.items() if end >= reached[0]}
        for number in range(count):
            end = longest.get(number)
            if end and start >= free[number]:
                free[number], changes = end, start
                if longest.get(number + count) == end:
                    found.append((start, number, end))
    return found


def find_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text as an array of (kind, start, end).

    Positions count code points, the end is exclusive. Spans are ordered by
    start, then by the order of ``rules``. A null or empty text has none.
    """

    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        search = _compiled(rules)[0]
        texts = [value or b"" for value in column.cast(pa.binary()).to_pylist()]
        spans = [[] for _ in texts]
        for i in _holding(texts, search):
            found = _matches(texts[i], rules)
            if not texts[i].isascii():
                points = np.cumsum((np.frombuffer(texts[i], dtype=np.uint8) & 0xC0) != 0x80)
                before = np.concatenate([[0], points])
                found = [(int(before[s]), n, int(before[e])) for s, n, e in found]
            spans[i] = [{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in sorted(found)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(spans, type=kind)

    return scan(F.col(text) if isinstance(text, str) else text)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count once."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))

    def cover(state: Column, span: Column) -> Column:
        between = F.substring(text, state["done"] + 1, span["start"] - state["done"])
        shown = F.concat(state["text"], between, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.when(span["start"] >= state["done"], shown).otherwise(state["text"]).alias("text"),
            F.greatest(state["done"], span["end"]).alias("done"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, state["done"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cover, finish)).otherwise(text)


def _listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each base kind it holds and where all secrets lie.

    ``base_sha256`` is the digest of the base kinds' spans alone, ``spans`` the
    list over all rules. Null texts hold none.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", find_secrets("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
