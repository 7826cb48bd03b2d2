"""Removal of byte strings that an earlier document holds already, by sorting hashes of strings.

Documents are compared by all their suffixes, but only through the first
``WINDOW`` bytes, and digit by digit from the most significant one. Suffixes that
share their digits so far stay together; whatever is alone leaves the sort, so
only repeated text reaches the last digits. The digits are hashes:

1. the anchor, a short string inside the window, chosen by its content alone.
   Neighbouring suffixes mostly share one anchor and travel as one run;
2. the run's whole text. Equal runs repeat all their windows;
3. the window itself, for runs that share their anchor but not all their text.

Strings count as equal when two hashes are: a run's anchor and text, and two
independent hashes of a window. One alone would take some different windows of a
large corpus for equal.

Equal groups after the last digit are exactly the repeated windows. The digits are
sorted in numpy, in buckets whose number follows from the amount of text. Of equal
texts in a unit of bounded size only the first document's is sent to a bucket, so
text that a large part of the corpus shares does not pile up in one. Runs that share
an anchor meet in one bucket, except for the anchors of common phrases: a sample of
the texts tells which these are, their runs are spread by their texts, and all their
windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from tradelake.llm.tables import stored

WINDOW = 50
ANCHOR = 24
_PIECE = 1 << 18
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_LAST = (1 << 63) - 1
_BUCKET_BYTES = 16 << 20
_UNIT = 400_000
# How much text is looked through for common anchors, and how many different runs make one common.
SAMPLE_BYTES = 32 << 20
COMMON = 64


@lru_cache(maxsize=len(_BASES))
def _powers(number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the bytes, the powers of a hash base, and their inverses, modulo 2**64."""
    values = np.random.default_rng(11 + number).integers(0, 1 << 64, 256, dtype=np.uint64)

    def powers(base: int) -> np.ndarray:
        factors = np.full(_PIECE + WINDOW, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return values, powers(_BASES[number]), powers(pow(_BASES[number], -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


class _Hashes:
    """Hashes of all strings within a piece of text; each ``number`` gives independent ones."""

    def __init__(self, data: np.ndarray, number: int) -> None:
        values, powers, self.inverse = _powers(number)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, begins: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self.sums[begins + sizes] - self.sums[begins]) * self.inverse[begins]


class Runs:
    """The runs of a piece of text: windows that begin at ``first`` to ``last`` share an anchor."""

    def __init__(self, data: np.ndarray) -> None:
        self.data, self.hashes = data, _Hashes(data, 0)
        grams = _mixed(self.hashes.of(np.arange(len(data) - ANCHOR + 1), ANCHOR))
        places = np.arange(len(grams), dtype=np.uint64)
        order = (grams & ~np.uint64(_PIECE * 2 - 1)) | places
        anchors = (_smallest(order, WINDOW - ANCHOR + 1) & np.uint64(_PIECE * 2 - 1)).astype(np.int64)
        begins = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.first = begins
        self.last = np.append(begins[1:], len(anchors)) - 1
        self.anchors = (grams[anchors[begins]] >> np.uint64(16)).astype(np.int64)
        sizes = self.last - self.first + WINDOW
        text = self.hashes.of(self.first, sizes) ^ (sizes.astype(np.uint64) << np.uint64(40))
        self.texts = (_mixed(text) >> np.uint64(8)).astype(np.int64)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of the chosen runs begin, and their hashes."""
        sizes = (self.last - self.first + 1)[chosen]
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begins = np.repeat(self.first[chosen], sizes) + offsets
        return begins, (_mixed(self.hashes.of(begins, WINDOW)) >> np.uint64(8)).astype(np.int64)

    def second_hashes(self, begins: np.ndarray) -> np.ndarray:
        """Independent hashes of the windows that begin at ``begins``."""
        return (_mixed(_Hashes(self.data, 1).of(begins, WINDOW)) >> np.uint64(16)).astype(np.int64)


def pieces(text: bytes) -> Iterator[tuple[int, Runs]]:
    """The runs of a text, in pieces of bounded size that share no window, with their places."""
    data = np.frombuffer(text, dtype=np.uint8)
    for begin in range(0, len(data) - WINDOW + 1, _PIECE):
        yield begin, Runs(data[begin : begin + _PIECE + WINDOW - 1])


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of 64-bit numbers, all first bytes first, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: list[bytes], width: int = 8) -> np.ndarray:
    """The numbers whose planes are given, one after another."""
    parts = []
    for data in planes:
        wide = np.zeros((len(data) // width, 8), dtype=np.uint8)
        wide[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
        parts.append(wide.view("<i8").reshape(-1))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


_SENT = pa.schema(
    [("bucket", pa.int64()), ("known", pa.bool_()), ("anchors", pa.binary()), ("texts", pa.binary()), ("ids", pa.binary())]
)
_TOLD = pa.schema([("id", pa.int64()), ("text", pa.int64()), ("repeated", pa.bool_())])


def _to_buckets(
    texts: np.ndarray, ids: np.ndarray, anchors: np.ndarray, buckets: int, number: int, common: np.ndarray
) -> pa.RecordBatch:
    """Send the digits of one unit of documents to their buckets.

    Texts are equal if their ``anchors``, or second hashes in their place, are too.
    Of equal texts only the smallest document's goes there. The other documents'
    are repeated for certain; they are marked as known and spread evenly.
    """
    order = np.lexsort((ids, texts))
    texts, ids, anchors = texts[order], ids[order], anchors[order]
    at = np.arange(len(ids))
    new = (np.diff(texts, prepend=-1) != 0) | (np.diff(anchors, prepend=-1) != 0)
    fresh = new | (np.diff(ids, prepend=-1) != 0)
    own = ids == ids[np.maximum.accumulate(np.where(new, at, 0))]
    meeting = np.where(np.isin(anchors, common), texts, anchors)
    places = np.where(own, meeting % buckets, (at // 4096 + number) % buckets)
    rows = []
    for known, kept in ((False, fresh & own), (True, fresh & ~own)):
        chosen = np.flatnonzero(kept)
        chosen = chosen[np.lexsort((ids[chosen], places[chosen]))]
        for part in np.split(chosen, np.flatnonzero(np.diff(places[chosen])) + 1):
            if len(part):
                first = None if known else _planes(anchors[part], 6)
                rows.append((int(places[part[0]]), known, first, _planes(texts[part], 7), _planes(ids[part])))
    columns = zip(*rows, strict=True) if rows else [[]] * len(_SENT)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SENT.types, strict=True)], schema=_SENT)


Digits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _in_units(found: Iterator[Digits]) -> Iterator[Digits]:
    """Join the digits of neighbouring pieces of text until there are enough to send, which bounds the memory."""
    unit, size = [], 0
    for digits in found:
        unit.append(digits)
        size += len(digits[0])
        if size >= _UNIT:
            yield tuple(map(np.concatenate, zip(*unit, strict=True)))
            unit, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*unit, strict=True)))


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Digits]:
    """The text, document and anchor of every run."""
    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            for _, runs in pieces(text.as_py()):
                yield runs.texts, np.full(len(runs.texts), i), runs.anchors


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Digits]:
    """The hashes and document of every window of the runs that share only their anchor."""
    for batch in batches:
        for i, text, runs in zip(batch["id"].to_pylist(), _unpacked(batch["packed"]), _numbers(batch["runs"]), strict=True):
            for _, piece in pieces(text):
                begins, hashes = piece.windows(np.isin(piece.texts, runs))
                yield hashes, np.full(len(hashes), i), piece.second_hashes(begins)


def _send(digits, buckets: int, common: np.ndarray):
    """Sends the digits that ``digits`` finds in batches of documents."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, unit in enumerate(_in_units(digits(batches))):
            yield _to_buckets(*unit, buckets, number, common)

    return send


def _several_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with several different runs in a unit, and their number."""
    for texts, _, anchors in _in_units(_runs_of(batches)):
        different = np.unique(np.column_stack([anchors, texts]), axis=0)[:, 0]
        found, counts = np.unique(different, return_counts=True)
        several = counts > 3
        yield pa.RecordBatch.from_arrays([pa.array(found[several]), pa.array(counts[several])], names=["anchor", "n"])


def _common_anchors(texts: DataFrame, size: int) -> np.ndarray:
    """Anchors of phrases that stand in many different surroundings, from a sample of the texts.

    The sample decides only where runs meet, never what counts as repeated.
    """
    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=7)
    counts = sample.mapInArrow(_several_runs, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([row["anchor"] for row in counts.where(F.col("n") >= COMMON).collect()], dtype=np.int64)


def _sort_buckets(common: np.ndarray):
    return lambda table: _sort_bucket(table, common)


def _sort_bucket(table: pa.Table, common: np.ndarray) -> pa.Table:
    """Sort the digits of a bucket and tell which texts are repeated.

    A text that is not, but shares its anchor with others, is told as such: its
    windows have to be compared. So are those of texts with a common anchor.
    """
    rows = table.to_pylist()
    known, sent = [row for row in rows if row["known"]], [row for row in rows if not row["known"]]
    texts, ids = _values([r["texts"] for r in sent], 7), _values([r["ids"] for r in sent])
    anchors = _values([r["anchors"] for r in sent], 6)
    order = np.lexsort((ids, texts, anchors))
    anchors, texts, ids = anchors[order], texts[order], ids[order]
    at = np.arange(len(ids))
    new_anchor = np.diff(anchors, prepend=-1) != 0
    new_text = new_anchor | (np.diff(texts, prepend=-1) != 0)
    repeated = ids > ids[np.maximum.accumulate(np.where(new_text, at, 0))] if len(ids) else at > 0
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, new_text) > 1 if len(ids) else new_anchor
    told = repeated | several[group] | np.isin(anchors, common)
    known_texts, known_ids = _values([r["texts"] for r in known], 7), _values([r["ids"] for r in known])
    columns = (
        np.concatenate([known_ids, ids[told]]),
        np.concatenate([known_texts, texts[told]]),
        np.concatenate([np.ones(len(known_ids), dtype=bool), repeated[told]]),
    )
    return pa.Table.from_arrays([pa.array(c) for c in columns], schema=_TOLD)


@F.arrow_udf(BinaryType())
def _packed(text: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=3)
    return pa.array([packer.compress(t.as_py() or b"") for t in text.cast(pa.binary())], pa.binary())


def _unpacked(column: pa.Array) -> Iterator[bytes]:
    unpacker = zstandard.ZstdDecompressor()
    return (unpacker.decompress(value.as_py()) for value in column)


def _numbers(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of a column of number lists; a null is an empty list."""
    return (np.array([], dtype=np.int64) if v.values is None else v.values.to_numpy() for v in column)


@F.arrow_udf(StructType().add("kept", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType()))
def _cut(packed: pa.Array, runs: pa.Array, windows: pa.Array) -> pa.Array:
    """Remove every byte that a repeated run or window covers."""
    rows = []
    for text, whole, single in zip(_unpacked(packed), _numbers(runs), _numbers(windows), strict=True):
        edges = np.zeros(len(text) + 1, dtype=np.int64)
        for begin, piece in pieces(text) if len(whole) or len(single) else ():
            repeated = np.isin(piece.texts, whole)
            np.add.at(edges, begin + piece.first[repeated], 1)
            np.add.at(edges, begin + piece.last[repeated] + WINDOW, -1)
            if len(single):
                places, hashes = piece.windows(~repeated)
                places = begin + places[np.isin(hashes, single)]
                np.add.at(edges, places, 1)
                np.add.at(edges, places + WINDOW, -1)
        removed = np.cumsum(edges)[:-1] > 0
        kept = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes()
        spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
        rows.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": spans})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Every byte goes that is covered by a string of ``WINDOW`` bytes which also
    begins in a document with a smaller id. Strings are judged on the input.
    Null texts count as empty. Rows without an id come after all others, and rows
    that share an id are not compared with each other.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // _BUCKET_BYTES + 1
    sent, told = "bucket long, known boolean, anchors binary, texts binary, ids binary", "id long, text long, repeated boolean"
    binary = texts.select("id", F.col("text").cast("binary").alias("text"))
    common, none = _common_anchors(binary, size), np.zeros(0, dtype=np.int64)
    runs = binary.mapInArrow(_send(_runs_of, buckets, common), sent)
    sorted_runs = stored(runs.groupBy("bucket").applyInArrow(_sort_buckets(common), told), "runs")
    packed = texts.select("id", "doc_id", _packed("text").alias("packed"))

    unsure = sorted_runs.where("not repeated").groupBy("id").agg(F.collect_set("text").alias("runs"))
    windows = packed.join(unsure, "id").select("id", "packed", "runs").mapInArrow(_send(_windows_of, buckets, none), sent)
    sorted_windows = windows.groupBy("bucket").applyInArrow(_sort_buckets(none), told).where("repeated")

    whole = sorted_runs.where("repeated").groupBy("id").agg(F.collect_set("text").alias("runs"))
    single = sorted_windows.groupBy("id").agg(F.collect_set("text").alias("windows"))
    cut = packed.join(whole.join(single, "id", "full"), "id", "left").select(
        "doc_id", _cut("packed", "runs", "windows").alias("cut")
    )
    n_bytes = F.octet_length("cut.kept") + F.col("cut.n_removed")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept")


def repeats_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what remains."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
