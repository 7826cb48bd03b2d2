"""Benchmark decontamination over a distributed positional inverted index.

Every benchmark item is cut into windows of consecutive words. For each window
the two terms that are rarest in the corpus stand for it. The index stores where
those terms occur in the documents: term, document and position. A window is
looked up by shifting the position lists of its two terms by their places in the
window and intersecting them: equal shifted positions are phrase candidates,
positions that differ a little are proximity candidates. Phrases are then confirmed on
all words of the window, and proximity matches on most of them: they show passages
that were edited after they were copied.

Everything runs on built-in functions. Frequent words cost nothing in the index,
because only the rarest terms of a window are stored, and a passage that a third
of the documents share adds postings in proportion to its occurrences.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.tables import small, stored

WINDOW_WORDS = 10
# How far the rarest terms of a proximity match may be off their places, and how many tenths of its words it holds.
SLOP, SHARED_TENTHS = 2, 8
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), _BETWEEN), "")


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``window_id``, ``terms`` and the sorted ids in ``items``.

    An item with fewer words than a window is one window; an item without words
    has none. A window's id is the hash of its words.
    """
    listed = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("all"))
    begins = F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))
    cut = listed.where(F.size("all") > 0).select("item", "all", F.explode(begins).alias("begin"))
    windows = cut.select("item", F.slice("all", F.col("begin") + 1, size).alias("terms"))
    return windows.groupBy("terms").agg(F.array_sort(F.collect_set("item")).alias("items")).select(
        F.xxhash64("terms").alias("window_id"), "terms", "items"
    )


def rarest_terms(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """The two rarest terms of every window: ``window_id, term, place, rank``.

    Frequencies count all words of all documents; ties go to the earlier place.
    Windows of one word have one term.
    """
    places = stored(windows.select("window_id", F.posexplode("terms").alias("place", "term")), "window-terms")
    vocabulary = small(stored(places.select("term").distinct(), "window-vocabulary"))
    spoken = documents.select(F.explode(words(F.col("text"))).alias("term"))
    counts = spoken.join(vocabulary, "term", "left_semi").groupBy("term").agg(F.count("*").alias("times"))
    by_rarity = Window.partitionBy("window_id").orderBy(F.coalesce("times", F.lit(0)), "place")
    ranked = places.join(counts, "term", "left").withColumn("rank", F.row_number().over(by_rarity) - 1)
    return ranked.where("rank < 2").select("window_id", "term", "place", "rank")


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored positional index of ``terms``: ``term, doc_id, version, position``.

    ``version`` is the hash of the text, so that rows which share an id but not
    their text stay apart.
    """
    listed = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(words(F.col("text"))).alias("position", "term")
    )
    wanted = small(stored(terms.select("term").distinct(), "index-terms"))
    return stored(listed.join(wanted, "term", "left_semi").select("term", "doc_id", "version", "position"), "postings")


def look_up(index: DataFrame, anchors: DataFrame, slop: int = 0) -> DataFrame:
    """Where both rarest terms of a window stand at their places, give or take ``slop`` words.

    Returns ``window_id, doc_id, version, start, gap``. A ``gap`` of zero makes a
    phrase candidate, a larger one a proximity match.
    """
    paired = anchors.join(anchors.groupBy("window_id").agg(F.max("rank").alias("last_rank")), "window_id")
    shifted = index.join(small(stored(paired, "anchors")), "term").select(
        "window_id", "doc_id", "version", "rank", "last_rank", (F.col("position") - F.col("place")).alias("start")
    )
    if not slop:
        keys = ["window_id", "doc_id", "version", "start"]
        met = shifted.groupBy(*keys).agg(F.count_distinct("rank").alias("ranks"), F.max("last_rank").alias("last_rank"))
        return met.where("ranks = last_rank + 1 and start >= 0").select(*keys, F.lit(0).alias("gap"))
    before = Window.partitionBy("window_id", "doc_id", "version").orderBy("start", "rank")

    def latest(rank: int) -> Column:
        return F.last(F.when(F.col("rank") == rank, F.col("start")), ignorenulls=True).over(before)

    met = shifted.withColumn("first", latest(0)).withColumn("second", F.when(F.col("last_rank") == 0, latest(0)).otherwise(latest(1)))
    gap = F.abs(F.col("first") - F.col("second"))
    return met.select("window_id", "doc_id", "version", F.least("first", "second").alias("start"), gap.alias("gap")).where(
        F.col("gap") <= slop
    )


def with_benchmark_hits(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with one more column, the struct ``benchmark_hits``.

    Its fields are ``n_words``, ``n_hit`` (words inside a benchmark window), ``items``,
    the sorted ids of the items that share a window with the document, and
    ``near_items``, those of which it only holds an edited window: both rarest terms
    at most ``SLOP`` words off and at least eight tenths of all terms. Null texts have no words. Items without an id count towards ``n_hit`` but
    cannot be listed. A column of that name in ``documents`` is replaced.
    """
    windows = stored(item_windows(items, size), "windows")
    anchors = stored(rarest_terms(windows, documents), "anchors")
    candidates = look_up(build_index(documents, anchors), anchors, SLOP)
    marks = F.transform("terms", lambda term: F.hash(term)).alias("marks")
    lengths = small(windows.select("window_id", F.size("terms").alias("length"), marks, "items"), 50_000)
    found = candidates.join(lengths, "window_id").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("window_id", "start", "length", "marks", "items")).alias("_candidates")
    )
    found = found.withColumnsRenamed({"doc_id": "_found_in", "version": "_found_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_found_in")) & (F.xxhash64("text") == F.col("_found_version"))
    held = documents.drop("benchmark_hits").join(found, same, "left").withColumn("_words", words(F.col("text")))

    def confirmed(match: Column) -> Column:
        phrase = F.slice("_words", F.greatest(match["start"], F.lit(0)) + 1, match["length"])
        return (match["start"] >= 0) & (F.xxhash64(phrase) == match["window_id"])

    def nearly(match: Column) -> Column:
        stretch = F.slice("_words", F.greatest(match["start"], F.lit(0)) + 1, match["length"] + SLOP)
        shared = F.size(F.array_intersect(F.transform(stretch, lambda word: F.hash(word)), match["marks"]))
        return ~confirmed(match) & (shared * 10 >= F.size(F.array_distinct(match["marks"])) * SHARED_TENTHS)

    def places(match: Column) -> Column:
        return F.sequence(match["start"], match["start"] + match["length"] - 1)

    nothing = F.array().cast("array<string>")
    hits = held.withColumns({"_hits": F.filter("_candidates", confirmed), "_near": F.filter("_candidates", nearly)})
    summary = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.coalesce(F.size(F.array_distinct(F.flatten(F.transform("_hits", places)))), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("_hits.items"))), nothing).alias("items"),
        F.coalesce(F.array_sort(F.array_except(F.flatten("_near.items"), F.flatten("_hits.items"))), nothing).alias("near_items"),
    )
    return hits.withColumn("benchmark_hits", summary).drop("_found_in", "_found_version", "_candidates", "_words", "_hits", "_near")


def contamination_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark, and of which items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "benchmark_hits.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
