"""The classifier chain on made-up texts: held-out accuracy, odd rows and its chaining."""

import random

import numpy as np

from tradelake.llm.toxicity import CATEGORIES, categorised, fit_chain, score, terms_of, train_chain

PLAIN = ["river", "stone", "cloud", "paper", "seven", "garden", "window", "market", "letter", "morning"]
RUDE = ["idiot", "clown", "trash", "pathetic"]


def made_up_texts(count, seed):
    """Texts of harmless words, every fourth with some abuse made up for the test."""
    draw = random.Random(seed)
    for number in range(count):
        toxic = number % 4 == 0
        words = draw.choices(PLAIN, k=40) + draw.sample(RUDE, 2) * toxic
        draw.shuffle(words)
        yield number, " ".join(words), int(toxic)


def test_held_out_accuracy(spark):
    known = list(made_up_texts(400, 1))
    docs = spark.createDataFrame([(i, t) for i, t, _ in known], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in known] + [(None, 1), (3, None)], "doc_id long, toxic int")
    chain = train_chain(categorised(docs, labels), CATEGORIES)
    new = list(made_up_texts(200, 2)) + [(1000, None, 0), (1001, "", 0), (1002, "market " * 100_000, 0)]
    held_out = spark.createDataFrame(new, "doc_id long, text string, is_toxic int")
    rows = held_out.select("is_toxic", score("text", chain).alias("scores")).collect()
    assert len(rows) == len(new)
    assert all((row.scores.toxic >= 0.5) == bool(row.is_toxic) for row in rows)


def test_no_labels_means_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    chain = train_chain(categorised(docs, labels), CATEGORIES)
    assert docs.select(score("text", chain).alias("scores")).first().scores.toxic < 0.01


def test_later_models_use_earlier_probabilities():
    draw = np.random.default_rng(0)
    marks = draw.integers(0, 2, (400, 1)).astype(float)
    first = marks[:, 0] == 1
    chain = fit_chain(marks, np.column_stack([first, first]).astype(float), ("first", "second"), {"a": 0})
    assert len(chain.models[1]) == len(chain.models[0]) + 1
    assert chain.models[1][-1] > 0.5


def test_terms_are_words_and_shared_stems():
    assert terms_of("Running runners, RUNNING x") == {"running", "runners", "x"}
    assert "runne-" in terms_of("runner runners runnerup")
    assert terms_of(None) == set()
