"""The corpus pipeline on a small made-up corpus. Abuse and credentials in it are made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "cloud", "paper", "garden", "window", "market", "letter", "morning", "bridge", "lamp", "field"]


def prose(draw, count=60):
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(count))


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(1)
    texts = {i: prose(draw) for i in range(60)}
    toxic = set(range(0, 60, 5))
    for i in toxic:
        texts[i] += " you idiot, what pathetic trash, clown"
    item = prose(draw, 20)
    texts |= {100: texts[7], 101: f"{prose(draw)} {item} {prose(draw)}", 102: f"{prose(draw)} token=abcdef123456 end"}
    texts |= {103: None, 104: ""}
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    masked = {r.doc_id: r for r in docs.collect()}
    assert masked[102].text.endswith(" [assign] end") and masked[102].n_chars == len(masked[102].text)

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The null and the empty text are copies of each other.
    assert set(kept) == set(masked) == set(range(60)) - toxic | {102, 103}
    assert all(len(r.ids) == 4 * r.n_tokens for r in kept.values())
