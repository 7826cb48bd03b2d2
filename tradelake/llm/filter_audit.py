"""How text filters interact: what each one removes in every order of application.

A document's failures are a set of filters, so all documents of a part fall into one
cell per set. A Gray-code walk visits every set of active filters by switching one
filter at a time. It keeps, for every cell, a counter of the active filters that the
cell fails, and a running number of survivors; only cells whose counter leaves or
reaches zero change it. The stored states answer every order by differences.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("documents", "good", "toxic")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives every set of active filters.

    ``cells[failed]`` holds the measures of the documents that fail exactly the
    filters whose bits are set in ``failed``; the result is indexed by the bits of
    the active filters.
    """
    count = len(cells)
    numbers = np.arange(count)
    failing, states = np.zeros(count, dtype=np.int64), np.zeros_like(cells)
    running, active = cells.sum(axis=0), 0
    states[0] = running
    for step in range(1, count):
        switched = step & -step
        active ^= switched
        touched = numbers & switched != 0
        if active & switched:
            running = running - cells[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + cells[touched & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def _orders(names: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """For every step of every order: the order, the step, the filters active before it and its own."""
    orders, steps, before, own = [], [], [], []
    for order in permutations(range(len(names))):
        active = 0
        for step, number in enumerate(order, 1):
            orders.append("".join(names[n] for n in order))
            steps.append(step)
            before.append(active)
            own.append(number)
            active |= 1 << number
    return orders, np.array(steps), np.array(before), np.array(own)


_STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def _told(names: str):
    """One row per part and step of an order, from the cells of the part."""
    count = len(names)
    orders, steps, before, own = _orders(names)
    sets = np.arange(1 << count)
    sizes = np.array([int(s).bit_count() for s in sets])
    weights = np.array([factorial(size) * factorial(max(count - 1 - size, 0)) for size in sizes])
    columns = [field.split()[0] for field in _STEPS.split(", ")]

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                cells = np.zeros((1 << count, len(MEASURES)), dtype=np.int64)
                for cell in found:
                    cells[cell["failed"]] = [cell[name] for name in MEASURES]
                states = survivors(cells)
                lost = states[before] - states[before | 1 << own]
                fails = np.array([cells[sets >> n & 1 == 1, 0].sum() for n in range(count)])
                shares = np.zeros(count, dtype=np.int64)
                for n in range(count):
                    others = sets[sets >> n & 1 == 0]
                    shares[n] = ((states[others] - states[others | 1 << n])[:, 0] * weights[others]).sum()
                values = [
                    states[before | 1 << own][:, 0],
                    lost[:, 0],
                    fails[own] - lost[:, 0],
                    cells[1 << own][:, 0],
                    lost[:, 1],
                    lost[:, 2],
                    shares[own],
                ]
                arrays = [pa.array([part] * len(orders), pa.string()), pa.array(orders), pa.array(steps, pa.int32())]
                yield pa.RecordBatch.from_arrays(arrays + [pa.array(v) for v in values], names=columns)

    return tell


def filter_interactions(docs: DataFrame, failures: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """What every filter removes at every step of every order, per ``part`` of ``docs``.

    ``failures`` maps one-letter names of filters to the conditions under which a
    document fails them; a null condition counts as passed. ``good`` and ``toxic``
    mark labelled documents. One row per part, ``filter_order`` and ``step``:
    ``kept`` documents after it, ``removed`` by it, ``redundant`` (they fail its
    filter, but were removed before), ``unique_fails`` (they fail its filter only),
    ``good_lost``, ``toxic_lost`` and ``shapley``, the documents that its filter
    removes in all orders together. A null part is an empty string.
    """
    failed = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << n) for n, c in enumerate(failures.values())), F.lit(0))
    marks = [F.coalesce(mark, F.lit(False)).cast("long").alias(name) for name, mark in (("good", good), ("toxic", toxic))]
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), *marks)
    cells = rows.groupBy("part", "failed").agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # At most one cell for every set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
    return parts.mapInArrow(_told("".join(failures)), _STEPS)


def text_measures(docs: DataFrame) -> DataFrame:
    """Narrow rows with what the text filters ask for; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    upper = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    words = docs.select(
        "doc_id",
        "source",
        F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.char_length(text).cast("long").alias("n_chars"),
        upper.cast("long").alias("n_upper"),
        text.rlike("[#$%&*|]").alias("has_symbol"),
        F.unhex(F.md5(text)).alias("content"),
    )
    counts = [F.size("words").cast("long").alias("n_words"), F.size(F.array_distinct("words")).cast("long").alias("n_distinct")]
    return words.select("doc_id", "source", *counts, "n_chars", "n_upper", "has_symbol", "content")


def with_first_copies(docs: DataFrame) -> DataFrame:
    """Add ``first``, the smallest ``doc_id`` with the same ``content``, where there are several rows."""
    firsts = docs.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return docs.join(firsts.where("n > 1").drop("n"), "content", "left")


def filter_audit_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How five text filters interact on the documents of every source.

    A text fails A with fewer than 50 words, B if fewer than 65 percent of its words
    are distinct, C if more than 5 percent of its characters are capitals, D if it has
    one of ``#$%&*|``, and E if a document with a smaller id has the same text. A
    document without id comes after all others.
    """
    docs = with_first_copies(text_measures(spark.read.parquet(f"{folder}/documents.parquet")))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy(F.col("doc_id").alias("labelled"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_upper") > 5 * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.coalesce(F.col("doc_id") > F.col("first"), F.col("first").isNotNull()),
    }
    joined = docs.join(labels, F.col("doc_id") == F.col("labelled"), "left")
    return filter_interactions(joined, failures, F.col("source"), F.col("good"), F.col("toxic"))
