"""Preparation of a document corpus in stages.

``STAGES`` lists (name, function).  Each function takes a session, the documents
that the stage before kept, and the folder of input tables; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, mixing, near_duplicates, passages, toxicity
from tablewright.llm.jobs import table
from tablewright.session import fresh_dir

LEAST_SIMILAR_PERCENT = 80    # from which documents count as near copies


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents below the toxicity model's own cut.

    Empty and null texts are scored as texts without words; without labels
    every document stays.
    """
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    names = ["doc_id", *(name for name in docs.columns if name != "doc_id")]
    places = [f"c{i}" for i in range(len(names))]              # the documents may have a column named score
    scored = toxicity.score_toxicity(docs, model, keep=names).toDF(*places, "score", "predicted")
    return scored.where(F.col("score") < model.cut).select(*places).toDF(*names).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    found = near_duplicates.find_near_duplicates(docs, least_percent=LEAST_SIMILAR_PERCENT)
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document also has; documents left without text go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    kept = passages.remove_repeats(docs, keep=others).where("n_removed < n_bytes OR n_bytes = 0")
    return kept.withColumnRenamed("kept_text", "text").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = (mixing.mix_sources(docs).where("copies > 0")        # equal for rows with the same id and source
              .select(F.col("doc_id").alias("id"), F.col("source").alias("origin"), "copies").distinct())
    same = docs["doc_id"].eqNullSafe(F.col("id")) & docs["source"].eqNullSafe(F.col("origin"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return docs.join(copies, same).withColumn("copy", repeated).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
