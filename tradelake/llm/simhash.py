"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Fingerprints link when they differ in few bits. Each is filed in one
table per segment of its bits, under the segment's value. Of two linked
fingerprints some segment differs in at most its share of the allowed bits, so
looking up the small Hamming ball around each segment finds every link; complete
distances are verified then.

Large families of near copies crowd into one entry of a table, where lookups would
form all their pairs. Fingerprints that meet such an entry are grouped by the members
of the ball around their whole value instead: two within the allowed distance share a
member, and each is linked to the smallest one there, at one link per member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.operators.components import linked_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 32
CROWDED = 64
_BLOCK = 1 << 16


def fingerprint_of(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle is hashed whole; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    shingles = [b" ".join(run) for run in runs]
    set_bits = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, len(shingles), _BLOCK):
        digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles[begin : begin + _BLOCK]])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(set_bits * 2 > len(shingles))
    return int(majority.view(">i8")[0])


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long; a null text gives zero, as an empty one does."""

    @F.arrow_udf("long")
    def compute(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.binary())
        return pa.array([fingerprint_of(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return compute(F.col(text) if isinstance(text, str) else text)


def ball_masks(bits: int, radius: int) -> Column:
    """All patterns of up to ``radius`` set bits among the lowest ``bits``, as an array of longs."""
    patterns = [sum(1 << bit for bit in chosen) for size in range(radius + 1) for chosen in combinations(range(bits), size)]
    return F.array(*[F.lit(p - (1 << BITS) if p >> (BITS - 1) else p).cast("long") for p in patterns])


def _table_matches(fingerprints: DataFrame, radius: int, crowded: int) -> DataFrame:
    """``node, other`` for all that lookups in the segment tables find; a crowded entry gives one null ``other``."""
    low = F.col("node").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    filed = fingerprints.select("node", F.posexplode(F.array(low, F.shiftrightunsigned("node", SEGMENT_BITS))).alias("segment", "value"))
    entry = ["segment", "value"]
    full = filed.groupBy(*entry).count().where(F.col("count") > crowded).select(*entry).checkpoint()
    table = filed.withColumnRenamed("node", "other").join(full, entry, "left_anti").unionByName(full, allowMissingColumns=True)
    asked = filed.withColumn("mask", F.explode(ball_masks(SEGMENT_BITS, radius)))
    return asked.select("node", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")).join(table, entry).select("node", "other")


def _ball_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Link every fingerprint to the smallest one in each ball of ``radius`` bits that holds both."""
    balls = fingerprints.select("node", F.explode(ball_masks(BITS, radius)).alias("mask"))
    balls = balls.select("node", F.col("node").bitwiseXOR(F.col("mask")).alias("centre"))
    return balls.select("node", F.min("node").over(Window.partitionBy("centre")).alias("other"))


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links ``node, other`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one column ``node`` of distinct longs. ``max_distance`` must be
    even. Entries of a segment table with more than ``crowded`` fingerprints are the
    crowded ones; the number changes which links are returned, never what they connect.
    """
    if max_distance % 2:
        raise ValueError("the allowed distance must be even")
    radius = max_distance // 2
    matches = _table_matches(fingerprints, radius, crowded).where("other is null or node > other")
    complete = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance
    matches = matches.where(F.col("other").isNull() | complete).distinct().checkpoint()
    in_crowds = _ball_links(matches.where("other is null").select("node"), radius)
    return matches.where("other is not null").unionByName(in_crowds.where("node != other").where(complete).distinct())


def _row_key(number: Column, text: Column) -> Column:
    return F.struct(F.xxhash64(number, text).alias("long"), F.hash(text, number).alias("short"))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per row of ``docs`` its id, ``fingerprint`` (long), ``component_id``, ``class`` and ``row_key``.

    The component is named by the smallest id that links reach, the row's own
    included; ``class`` is its smallest fingerprint. ``row_key`` tells rows apart
    that differ in their id or text. Rows with a null id keep their row and join components, but never
    name one that has another id. Repeated rows are repeated in the result.
    """
    text = F.col(text_column)
    printed = docs.select(
        F.col(id_column).alias("id"), fingerprint(text, shingle).alias("node"), _row_key(F.col(id_column), text).alias("row_key")
    ).checkpoint()
    first = printed.groupBy("node").agg(F.min("id").alias("first_id")).checkpoint()
    labels = linked_components(near_links(first.select("node"), max_distance))
    grouped = first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "label").select("node", "component_id", F.col("label").alias("class"))
    return printed.join(classes, "node").select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id", "class", "row_key"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every near-duplicate component, the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle=shingle, max_distance=max_distance)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    chosen = groups.groupBy("class").agg(first).select(F.col("first.row_key").alias("_key"))
    kept = docs.withColumn("_key", _row_key(F.col("doc_id"), F.col("text"))).join(chosen, "_key", "left_semi")
    # Of equal rows one stays. The join has brought them together already.
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return kept.withColumn("_copy", copy).where("_copy = 1").drop("_copy", "_key")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
