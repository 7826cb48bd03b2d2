"""Toxicity scoring by a chain of linear classifiers.

Toxicity categories are predicted one after another. Each category has a linear
model over the words of a document and over the probabilities of the categories
before it. So that a model learns from probabilities as uncertain as those it
will see later, the earlier probabilities of its training rows come from models
that were fitted without those rows.

The models are fitted on a bounded sample of the labelled documents. What leaves
the executors is at most ``max_rows`` times ``max_terms`` term marks; scoring
then reads every document where it lies, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tradelake.llm.tables import stored

_WORD = re.compile(r"[^\W\d_]+")

# Seed words that mark two finer categories on documents labelled toxic: names
# called at a person, and contempt for a thing or a deed.
INSULTS = ("clown", "idiot", "loser", "moron", "scum")
CONTEMPT = ("disgusting", "pathetic", "stupid", "trash", "worthless")
CATEGORIES = ("insult", "contempt", "toxic")


def terms_of(text: str | None) -> set[str]:
    """What the models see of a text: its distinct lower-case words, and common stems.

    A stem is the first five letters of three or more different words, written
    with a hyphen. It tells abuse in languages that build compounds and endings,
    where few whole words come up twice.
    """
    words = set(_WORD.findall((text or "").lower()))
    stems = Counter([word[:5] for word in words if len(word) > 5])
    return words.union([stem + "-" for stem, count in stems.items() if count >= 3])


@F.arrow_udf(ArrayType(StringType()))
def distinct_terms(text: pa.Array) -> pa.Array:
    """Column form of ``terms_of``."""
    return pa.array([sorted(terms_of(t.as_py())) for t in text], pa.list_(pa.string()))


@dataclass(frozen=True)
class ClassifierChain:
    """Fitted models: per category an intercept, term weights and weights of earlier categories."""

    categories: tuple[str, ...]
    terms: dict[str, int]
    models: tuple[np.ndarray, ...]

    def probabilities(self, marks: np.ndarray) -> np.ndarray:
        """Chained probabilities, one column per category, from rows of term marks."""
        found = np.empty((len(marks), 0))
        for model in self.models:
            found = np.column_stack([found, _predict(model, np.column_stack([marks, found]))])
        return found


def _predict(model: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ model[1:] + model[0], -30, 30)))


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.3, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton steps with a ridge penalty; the intercept comes first."""
    rows = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-3] + [ridge] * features.shape[1])
    model = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = _predict(model, features)
        slope = rows.T @ (target - chance) - penalty @ model
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        model = model + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return model


def fit_chain(
    marks: np.ndarray, targets: np.ndarray, categories: tuple[str, ...], terms: dict[str, int], folds: int = 4
) -> ClassifierChain:
    """Fit one model per category, with out-of-fold probabilities of the earlier ones as features."""
    fold = np.arange(len(marks)) % folds
    earlier, models = np.empty((len(marks), 0)), []
    for target in targets.T:
        features = np.column_stack([marks, earlier])
        models.append(fit_linear(features, target))
        held_out = np.zeros(len(marks))
        for k in range(folds):
            if (fold == k).any():
                partial = fit_linear(features[fold != k], target[fold != k])
                held_out[fold == k] = _predict(partial, features[fold == k])
        earlier = np.column_stack([earlier, held_out])
    return ClassifierChain(categories, terms, tuple(models))


def train_chain(
    labelled: DataFrame,
    categories: tuple[str, ...],
    max_rows: int = 8000,
    max_terms: int = 300,
    min_documents: int = 5,
) -> ClassifierChain:
    """Fit a chain on ``labelled``, which has ``terms`` (array) and a boolean column per category.

    At most ``max_rows`` rows are used, those with the smallest hash of their
    terms, and the ``max_terms`` terms whose presence tells a category apart
    most clearly. Without any rows the chain gives every text a low probability.
    """
    sample = labelled.select("terms", *categories).orderBy(F.xxhash64("terms"), *categories).limit(max_rows)
    sample = stored(sample, "toxicity-sample")
    totals = sample.agg(F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in categories]).first()
    if not totals.n:
        return ClassifierChain(categories, {}, tuple(np.array([-9.0] + [0.0] * k) for k in range(len(categories))))
    counts = sample.select(F.explode("terms").alias("term"), *categories).groupBy("term")
    seen = counts.agg(F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in categories])

    def distance(category: str) -> Column:
        """Standard deviations between a term's count in the category and its expected count."""
        expected = F.col("n") * totals[category] / totals.n
        return F.abs(F.col(category) - expected) / F.sqrt(expected + 1)

    telling = seen.where(F.col("n") >= min_documents).orderBy(
        F.greatest(F.lit(0.0), *map(distance, categories)).desc(), "term"
    )
    terms = {row.term: i for i, row in enumerate(telling.select("term").limit(max_terms).collect())}
    known = F.array(*[F.lit(term) for term in terms]) if terms else F.array().cast("array<string>")
    rows = sample.select(F.array_intersect("terms", known).alias("terms"), *categories).collect()
    marks = np.zeros((len(rows), len(terms)))
    for i, row in enumerate(rows):
        marks[i, [terms[term] for term in row.terms]] = 1
    targets = np.array([[float(bool(row[c])) for c in categories] for row in rows])
    return fit_chain(marks, targets, categories, terms)


def score(text: Column | str, chain: ClassifierChain) -> Column:
    """A struct with the probability of each category for a text; null counts as empty."""
    kind = ",".join(f"{category}:double" for category in chain.categories)

    @F.arrow_udf(f"struct<{kind}>")
    def predict(column: pa.Array) -> pa.Array:
        known = chain.terms.keys()
        marks = np.zeros((len(column), len(chain.terms)), dtype=np.float32)
        for i, value in enumerate(column):
            held = [chain.terms[term] for term in terms_of(value.as_py()) & known]
            marks[i, held] = 1
        found = chain.probabilities(marks)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=list(chain.categories))

    return predict(F.col(text) if isinstance(text, str) else text)


def categorised(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> DataFrame:
    """Labelled documents with their terms and three categories, from most specific to ``toxic``.

    The labels tell toxic from clean only; seed words on toxic documents mark the
    finer categories. At most ``max_rows`` labels are used, chosen by the hash
    of their document id; that bound also makes them safe to broadcast.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = texts.select(distinct_terms("text").alias("terms"), (F.col("toxic") == 1).alias("toxic"))

    def holds(seeds: tuple[str, ...]) -> Column:
        return F.col("toxic") & F.arrays_overlap("terms", F.array(*map(F.lit, seeds)))

    return known.select("terms", holds(INSULTS).alias("insult"), holds(CONTEMPT).alias("contempt"), "toxic")


def toxicity_chain(spark: SparkSession, docs: DataFrame, folder: str) -> ClassifierChain:
    """The chain for ``docs``, trained on those that the folder's labels cover."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return train_chain(categorised(docs, labels), CATEGORIES)


def toxicity_of_documents(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per document the probability of each category and whether it counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chain = toxicity_chain(spark, docs, folder)
    scored = docs.select("doc_id", score("text", chain).alias("scores"))
    return scored.select(
        "doc_id",
        *[F.col(f"scores.{c}").alias(f"p_{c}") for c in CATEGORIES],
        (F.col("scores.toxic") >= threshold).alias("is_toxic"),
    )
