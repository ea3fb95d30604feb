"""Prepare a text corpus for training: five stages from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and is written as
Parquet and read again before the next, so a lost executor never sets the run back
by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transloom.llm import benchmark_leaks, jobs, near_dups, packing, secrets, toxicity
from transloom.llm.tokens import default_vocabulary
from transloom.session import new_run_dir
from transloom.sources.sinks import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    scored = toxicity.score_toxicity(docs, jobs.toxic_model(spark, docs, folder))
    return scored.where(F.col("score") < toxicity.REJECT).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles have a similarity of 0.8 or more.

    Documents without words or without an id are in no group and stay. Of repeated rows one stays.
    """
    found = near_dups.near_duplicates(docs).where("doc_id is not null and not kept").select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("text key", F.xxhash64("text"))
    rest = keyed.join(found, (keyed["doc_id"] == found["doc_id"]) & (keyed["text key"] == found["text_key"]), "left_anti").drop("text key")
    named, unnamed = rest.where("doc_id is not null"), rest.where("doc_id is null")
    return named.dropDuplicates(["doc_id", "text"]).union(unnamed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return benchmark_leaks.benchmark_leaks(docs, benchmark).where(F.size("leaks") == 0).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew where the text changed."""
    masked = secrets.mask_secrets(docs, secrets.fit_markov(docs))
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 ids."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("benchmark leaks", drop_benchmark_leaks),
          ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, name.replace(" ", "-")) + "/t")
    return docs
