"""Customers who are registered under slightly different identities.

Identities are compared by their pieces of three characters, without case, accents and
spacing. Two sets of pieces that share enough of them also share two of their rarest
few, so only sets of fitting sizes that meet in two such pieces are looked at. A bitmap
of the pieces rules out nearly all other sets before any pair is written. Identities
with equal pieces are compared once for all of them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tradelake.functions.customers import customer_key, is_valid_customer
from tradelake.plans import feed
from tradelake.session import checkpoint_dir

TENTHS = 7

# Pieces of two forms together from which on single pieces are their keys.
LONG = 120


def pieces_of(identity: str) -> list[str]:
    """The distinct runs of three characters of an identity, in lower case without marks, spaces and underscores.

    A shorter rest is one piece, an empty one has none.
    """
    letters = unicodedata.normalize("NFKD", identity).lower()
    rest = "".join(c for c in letters if not (c.isspace() or c == "_" or unicodedata.category(c).startswith("M")))
    return sorted({rest[i : i + 3] for i in range(max(len(rest) - 2, 1))}) if rest else []


@F.arrow_udf(ArrayType(StringType()))
def _pieces(identities: pa.Array) -> pa.Array:
    return pa.array([pieces_of(identity.as_py()) for identity in identities], pa.list_(pa.string()))


def customer_identities(customers: DataFrame, feeds: Iterable[DataFrame]) -> DataFrame:
    """The distinct ``identity`` of every valid customer document, stored or arriving."""
    found = customers.where(is_valid_customer()).select(customer_key().alias("identity"))
    for rows in feeds:
        arriving = feed.customer_events(rows).where("op in ('insert', 'replace')")
        found = found.unionByName(arriving.select(F.col("customer_natural_key").alias("identity")))
    return found.distinct()


def _signatures(forms: DataFrame) -> DataFrame:
    """What similar forms have in common: ``key``, by ``form`` and its ``size``, with the size ``other`` it may meet.

    If two forms of given sizes are similar, they share so many pieces that two of these
    are among the first few of either form, rarest first. Every two of those make a key,
    or each of them if the forms are long and would have too many twos.
    ``low`` and ``high`` have a bit set for each piece.
    """
    listed = forms.select("form", F.size("pieces").alias("size"), F.explode("pieces").alias("piece"))
    counts = listed.groupBy("piece").agg(F.count("*").alias("n"))
    bit = F.pmod(F.xxhash64("piece"), F.lit(128)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    ranked = listed.join(counts, "piece").groupBy("form", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("ranked"),
        *(F.bit_or(F.when(half, one).otherwise(F.lit(0).cast("long"))).alias(name) for name, half in (("low", bit < 64), ("high", bit >= 64))),
    )
    others = F.sequence(F.ceil(F.col("size") * TENTHS / 10).cast("int"), F.floor(F.col("size") * 10 / TENTHS).cast("int"))
    sizes = ranked.withColumn("other", F.explode(others))
    shared = F.ceil((F.col("size") + F.col("other")) * TENTHS / (10 + TENTHS))
    first = F.slice("ranked", 1, (F.col("size") - shared + 2).cast("int"))
    sizes = sizes.withColumn("first", F.transform(first, lambda p: F.xxhash64(p["piece"])))
    pair = [F.greatest("size", "other"), F.least("size", "other")]
    twos = F.transform("first", lambda x, i: F.transform(F.slice("first", i + 2, F.size("first")), lambda y: F.xxhash64(x, y, *pair)))
    ones = F.transform("first", lambda x: F.xxhash64(x, *pair))
    keys = F.when(F.col("size") + F.col("other") > LONG, ones).otherwise(F.flatten(twos))
    return sizes.select(F.explode(keys).alias("key"), "form", "size", "other", "low", "high")


def similar_identities(identities: DataFrame) -> DataFrame:
    """Pairs of different identities that share at least seven tenths of all their pieces.

    Returns ``key_a``, ``key_b`` (``key_a`` first by code points) and ``similarity``, the
    pieces they share divided by the distinct pieces of both.
    """
    checkpoint_dir(identities.sparkSession)
    named = identities.select("identity", _pieces("identity").alias("pieces")).where(F.size("pieces") > 0)
    named = named.withColumn("text", F.md5(F.array_join("pieces", "\n"))).checkpoint()
    forms = named.groupBy("text").agg(F.first("pieces").alias("pieces"))
    forms = forms.withColumn("form", F.monotonically_increasing_id()).checkpoint()

    keys = _signatures(forms)
    larger, smaller = (
        keys.where(kind).select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("form", "size", "low", "high")))
        for side, kind in (("a", "size >= other"), ("b", "size <= other"))
    )
    # Pieces that only one of two forms has set at least so many bits that differ.
    differing = sum((F.bit_count(F.col(f"{half}_a").bitwiseXOR(F.col(f"{half}_b"))) for half in ("low", "high")), F.lit(0))
    near = differing * (10 + TENTHS) <= (F.col("size_a") + F.col("size_b")) * (10 - TENTHS)
    once = (F.col("size_a") > F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("form_a") < F.col("form_b")))
    # There are some hundred keys for each form, too many for a broadcast.
    pairs = larger.join(smaller.hint("merge"), (larger["key"] == smaller["key"]) & once & near).select("form_a", "form_b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(forms.select(*(F.col(c).alias(f"{c}_{side}") for c in ("form", "text", "pieces"))), f"form_{side}")
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    pairs = pairs.select("text_a", "text_b", shared.alias("shared"), (F.size("pieces_a") + F.size("pieces_b") - shared).alias("all"))
    pairs = pairs.where(F.col("shared") * 10 >= F.col("all") * TENTHS)
    pairs = pairs.select(F.col("text_a").alias("a"), F.col("text_b").alias("b"), (F.col("shared") / F.col("all")).alias("similarity"))

    first, second = (named.select(F.col("text").alias(text), F.col("identity").alias(key)) for text, key in (("a", "x"), ("b", "y")))
    alike = first.join(second, F.col("a") == F.col("b")).where("x < y").select("x", "y", F.lit(1.0).alias("similarity"))
    found = pairs.join(first, "a").join(second, "b").select("x", "y", "similarity").unionByName(alike)
    return found.select(F.least("x", "y").alias("key_a"), F.greatest("x", "y").alias("key_b"), "similarity")
