"""Jobs over a folder of input tables: ``documents``, ``embeddings``, ``pages`` and ``labels``.

Each takes a session and the folder, reads ``<name>.parquet`` whole and returns
one operation's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe, fill_middle, host_trust, licenses, mixing, near_duplicates as near, neighbours, passages, quality, repetition,
    toxicity, whitening)
from tablewright.llm.host_trust import Rule

# The longest rule that fits a page's host and path decides.
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return repetition.judge_repetition(table(spark, tables_dir, "documents"))


def token_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(table(spark, tables_dir, "documents"), path, with_ids=False)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` rows lent no label to the fit."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule or link-graph verdict for the URL of every page."""
    return host_trust.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with their similarity to the usual wording."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near.find_near_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return passages.remove_repeats(table(spark, tables_dir, "documents")).drop("kept_text")


def fill_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts and form of every document as a fill-in-middle text, with digests of it and of the text rebuilt from it."""
    formed = fill_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    rebuilt = fill_middle.restored(F.col("output"), F.col("form"))
    return formed.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every vector, one row each, with the share of the variance that they explain."""
    vectors = table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    shares = F.lit([float(share) for share in model.explained] or [0.0])
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                       F.col("deviation").cast("long").alias("deviation"), "whitened",
                       F.get(shares, "at").alias("explained"),
                       F.lit(whitening.identity_error(vectors, model)).alias("identity_error"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` rows lent no label to the fit."""
    docs = table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
