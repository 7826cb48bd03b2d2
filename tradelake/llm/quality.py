"""Quality rules judged per document and per host.

Every document is measured by simple text rules. A host's share of failing
documents then says how far its remaining documents can be trusted. Shares of
hosts with few documents are unreliable, so they are shrunk towards the corpus:
a beta distribution is fitted to the hosts' failure rates by their mean and
variance, and serves as the prior of every host's own rate. Hosts whose shrunk
rate is too high lose all their documents.

All measures are built-in functions over one document at a time; only the small
table of measures is shuffled, and failures are summed before they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import stored

RUN_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, run: int = RUN_WORDS) -> Column:
    """How many words lie in runs of ``run`` words that occur at least twice in the text.

    Runs are compared by their hashes. Only texts with any repeated run are
    looked at closely: their runs are sorted by hash, those with an equal
    neighbour are kept, and the words they cover are counted.
    """

    def covered(begins: Column) -> Column:
        """Words covered by runs that begin at the given sorted places."""

        def new_words(begin: Column, i: Column) -> Column:
            return F.least(F.lit(run), F.coalesce(F.get(begins, i + 1) - begin, F.lit(run)))

        return F.aggregate(F.transform(begins, new_words), F.lit(0), lambda total, n: total + n)

    def repeated(sorted_runs: Column) -> Column:
        def has_equal(item: Column, i: Column) -> Column:
            before = F.get(sorted_runs, i - 1)["hash"].eqNullSafe(item["hash"])
            return before | F.get(sorted_runs, i + 1)["hash"].eqNullSafe(item["hash"])

        return F.array_sort(F.transform(F.filter(sorted_runs, has_equal), lambda item: item["place"]))

    def closely(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return _bound(F.sort_array(placed), lambda runs: _bound(repeated(runs), covered))

    def look(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(closely(hashes))

    def runs_of(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - run)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(run)]))

    def of_words(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= run, _bound(runs_of(hashes), look)).otherwise(F.lit(0))

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def measures(text: Column) -> dict[str, Column]:
    """Word and symbol counts of a text; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    worded = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    return {
        "n_words": _bound(words, lambda w: F.struct(F.size(w).alias("words"), repeated_words(w).alias("repeated"))),
        "word_chars": F.char_length(F.translate(text, _SPACES, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, _SYMBOLS, "")),
        "n_dup_lines": _bound(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
    }


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures and the base verdict of every row, stored: ``doc_id``, ``host`` and the counts."""
    found = docs.select("doc_id", F.col(host).alias("host"), *[m.alias(n) for n, m in measures(F.col("text")).items()])
    counts = {
        "n_words": F.col("n_words.words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": F.col("n_words.repeated"),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    plain = found.select("doc_id", "host", *[c.cast("long").alias(n) for n, c in counts.items()])
    return stored(plain.withColumn("base_failed", failed), "quality-measures")


def host_rates(documents: DataFrame) -> DataFrame:
    """Per known host its documents, its failures and its failure ``rate``, shrunk by the common prior.

    The prior's mean and strength follow from the mean and variance of the raw
    rates. Where these do not vary more than chance would make them, hosts are
    taken to be alike and the prior is given the weight of the whole corpus.
    """
    hosts = documents.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failures")
    )
    raw = F.col("failures") / F.col("n")
    corpus = hosts.agg(
        (F.sum("failures") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(raw), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("n")).alias("per_host"),
        F.sum("n").alias("total"),
    ).first()
    mean = corpus.mean or 0.0
    chance = mean * (1 - mean)
    beyond = corpus.variance - chance * (corpus.per_host or 0.0)
    strength = max(chance / beyond - 1, 1.0) if beyond > 0 else float(corpus.total or 1)
    shrunk = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", "n", "failures", shrunk.alias("rate"))


def judged(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measures, base verdict and ``kept`` for every row of ``docs``.

    A row is kept if it passes the base rules and its host's shrunk failure rate
    is at most ``max_rate``. Rows without a host are judged by themselves.
    """
    documents = measured(docs, host)
    rates = host_rates(documents).select("host", (F.col("rate") > max_rate).alias("host_failed"))
    joined = documents.join(rates, "host", "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of every document, with its source as the host."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet")).drop("host", "host_failed")
