"""Prepares a document corpus for language-model training, stage by stage.

Toxic documents go, one document of every near-duplicate group stays, documents
that hold benchmark passages go, secrets are masked, and what is left is encoded.
Each stage works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.bpe import encode_and_decode, tokenizer_path
from tradelake.llm.decontamination import with_benchmark_hits
from tradelake.llm.secrets import find_secrets, redact
from tradelake.llm.simhash import without_near_duplicates
from tradelake.llm.tables import stored
from tradelake.llm.toxicity import score, toxicity_chain


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose chained toxicity probability is below one half."""
    chain = toxicity_chain(spark, docs, folder)
    return docs.where(score("text", chain)["toxic"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group whose SimHash fingerprints link."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_benchmark_hits(docs, items).where("benchmark_hits.n_hit = 0").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret replaced by its kind in brackets and the length brought up to date."""
    found = docs.withColumn("_secrets", find_secrets("text"))
    masked = found.withColumn("text", redact(F.col("text"), F.col("_secrets"))).drop("_secrets")
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers) and their decoded text."""
    coded = docs.select("doc_id", "lang", "source", encode_and_decode(spark, "text", tokenizer_path()).alias("coded"))
    n_tokens = (F.octet_length("coded.ids") / 4).cast("long")
    return coded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "coded.ids", "coded.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, storing the result of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
