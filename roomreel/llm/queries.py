"""The corpus operators applied to stored tables: each function takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm import (
    benchmark_passages, byte_bpe, code_index, filter_audit, license_scan, main_text, near_duplicates, secret_scan, shards,
    target_sampling, token_files, toxicity, url_rules)
from roomreel.session import materialize, new_work_dir
from roomreel.sources.tables import read_table

RANK_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def rank_lines(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    encoded = byte_bpe.encode(docs, rank_lines(tokenizer_dir), decoded="decoded", keep_text=False)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training part of the labels."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = toxicity.fit_from_tables(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, keep_text=False)
    return scored.select("doc_id", (~toxicity.training_part("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "offending")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return code_index.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near duplicates and whether it is the one to keep."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of those, and all spans."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = secret_scan.find_secrets(docs, keep_text=False)
    basic = F.filter("secrets", lambda span: span["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", _count("assign"), _count("access"), _count("hex"),
                        F.sha2(_joined(basic), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the page rules."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    rules = spark.createDataFrame(url_rules.PAGE_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 24 shards of nearly equal size."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    placed = shards.assign_shards(docs, 24, keep_text=False)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document mentions."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return main_text.extract_main_text(pages, into="text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = benchmark_passages.find_passages(docs, read_table(spark, tables_dir, "benchmark"), keep_text=False)
    items = F.sort_array(F.array_distinct(F.array_compact(F.col("matches")["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "matches")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, and digest what is read back from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = path or new_work_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), tokenizer, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark items first."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    gains = target_sampling.bucket_gains(target_sampling.bucket_counts(docs),
                                         target_sampling.bucket_counts(read_table(spark, tables_dir, "benchmark")))
    scored = materialize(target_sampling.score_documents(docs, gains, seed=2024, keep_text=False), "scored_documents")
    return target_sampling.draw(scored, percent=10, least_features=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each source, in every order they could run in."""
    failures = filter_audit.document_failures(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(failures.join(labels, "doc_id", "left"), list("ABCDE"), ["good", "toxic"])
