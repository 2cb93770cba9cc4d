"""Preparing stored documents for training: filter, deduplicate, decontaminate, redact, tokenize.

Every stage takes (spark, docs, tables folder) and returns the documents that it keeps, with the
columns of ``documents``; the last returns token ids. A document without text is kept by all of them, and
an empty table stays empty. `run` writes each stage's result as Parquet in
the shared checkpoint folder and reads it back for the next, so a lost executor never reaches
further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm import benchmark_passages, byte_bpe, near_duplicates, queries, secret_scan, toxicity
from roomreel.session import materialize
from roomreel.sources.tables import read_table

REDACTED = "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it is fitted on the labelled ones among them."""
    model = toxicity.fit_from_tables(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_document"), docs["text"])
    scored = toxicity.score_toxicity(rows, model, keep_text=False)
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return benchmark_passages.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay, and ``n_chars`` follows the new text."""
    redacted = secret_scan.redact(docs, REDACTED)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode(docs.select("doc_id", "text", "lang", "source"), queries.rank_lines(), keep_text=False)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
