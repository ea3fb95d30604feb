"""Corpus jobs on the tables of a folder: each reads its tables, applies one operator and returns a digest of the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transloom.llm import benchmark_leaks as leaks
from transloom.llm import id_files, licenses, near_dups, packing, passages, secrets, sharding, toxicity, vector_near_dups
from transloom.llm.tokens import default_vocabulary
from transloom.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_notices_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document: places of the phrases, labels and a score."""
    found = licenses.license_notices(_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    places = F.flatten(F.transform(phrases, lambda m: m["places"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Documents dealt to equal shards by their id, and where each would be with one shard more."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(records, "doc_id", [1.0] * shards, [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of word pairs have a Jaccard similarity of 0.8 or more, one row per document."""
    found = near_dups.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def held_out(doc_id: Column) -> Column:
    """A third of the rows, by a hash of their id, whose labels no model learns."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def toxic_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Toxicity model from the labelled rows of ``docs`` that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return toxicity.fit_toxicity(docs, toxicity.labelled_texts(docs, labels))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples nearest to it as evidence."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxic_model(spark, docs, folder), ["doc_id"])
    return scored.select("row.doc_id", F.coalesce(held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"), "evidence")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents: a row per document and item, with the best match's words and similarity."""
    found = leaks.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_markov(docs), ["doc_id"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), count("random"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written in order of ``doc_id`` as range-coded files and read back: place, number and checksum."""
    path = new_run_dir(spark, "token-ids") + "/ids"
    id_files.write_id_files(_table(spark, folder, "documents"), path, default_vocabulary())
    return id_files.read_id_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others: links and component of every vector."""
    return vector_near_dups.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes that documents with smaller ids hold: what was removed, and a digest of the rest."""
    found = passages.repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
