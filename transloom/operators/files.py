"""Per-file facts over the live file set, and repository profiles built from them.

Every classification here is a column expression over ``path``, so it runs in the
scan stage; only the profile aggregations shuffle, and they shuffle small rows
(keys and counts), never file content. Jobs on sizes take ``repo, path, size_bytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transloom.functions.paths import in_skipped_dir, language_of, manifest_of, output_path

KEY = ["repo", "path"]


def decoded_text(content):
    """UTF-8 text with each maximal invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Byte size, SHA-256 of the raw bytes and leniently decoded text of every file."""
    return files.select(*KEY, F.octet_length("content").cast("long").alias("size_bytes"),
                        F.sha2(F.col("content"), 256).alias("sha256"),
                        decoded_text(F.col("content")).alias("text"))


def prune_directories(files: DataFrame) -> DataFrame:
    """Files not under a build, vendor, cache or tool folder (whole folder names, case-sensitive)."""
    return files.filter(~in_skipped_dir(F.col("path")))


def detect_language(files: DataFrame, language: str | None = None) -> DataFrame:
    """Kept files with a mapped suffix and their language; optionally one language only."""
    out = prune_directories(files).withColumn("language", language_of(F.col("path")))
    out = out.filter(F.col("language").isNotNull())
    if language is not None:
        out = out.filter(F.col("language") == F.lit(language))
    return out


def dependency_files(files: DataFrame) -> DataFrame:
    """Kept files whose name is a package manifest, with that name."""
    return (prune_directories(files).withColumn("manifest", manifest_of(F.col("path")))
            .filter(F.col("manifest").isNotNull()))


def language_distribution(files: DataFrame) -> DataFrame:
    """Files and bytes per repository and language."""
    return (detect_language(files).groupBy("repo", "language")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes")))


def repo_manifest(files: DataFrame) -> DataFrame:
    """Profile of every repository that has a live file.

    Primary language by file count (ties to the alphabetically first, 'unknown'
    when there are none), file and byte totals over source files, the sorted
    manifest names and the per-language file counts. Per-repository lists are
    bounded: at most one entry per known language or manifest name.
    """
    kept = ~in_skipped_dir(F.col("path"))
    dist = (files.groupBy("repo", F.when(kept, language_of(F.col("path"))).alias("language"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                 F.collect_set(F.when(kept, manifest_of(F.col("path")))).alias("manifests")))
    source = F.col("language").isNotNull()
    out = dist.groupBy("repo").agg(
        F.min_by("language", F.when(source, F.struct((-F.col("files")).alias("n"), F.col("language")))).alias("primary_language"),
        F.sum(F.when(source, F.col("files"))).cast("long").alias("total_files"),
        F.sum(F.when(source, F.col("bytes"))).cast("long").alias("total_bytes"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(source, F.struct("language", "files"))))).alias("language_distribution"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("manifests")))).alias("dependency_files"))
    return out.select(
        "repo",
        F.coalesce("primary_language", F.lit("unknown")).alias("primary_language"),
        F.coalesce("total_files", F.lit(0).cast("long")).alias("total_files"),
        F.coalesce("total_bytes", F.lit(0).cast("long")).alias("total_bytes"),
        F.coalesce("dependency_files", F.array().cast("array<string>")).alias("dependency_files"),
        F.coalesce("language_distribution", F.create_map().cast("map<string,bigint>")).alias("language_distribution"))


def cap_per_repo(files: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` source files of each repository by path (byte order), ranked from 1.

    ``row_number`` with a rank filter lets Spark cut each group to ``n`` rows
    before the shuffle, so a large repository does not move all its rows.
    """
    ranked = detect_language(files).select(*KEY, "language").withColumn(
        "rank", F.row_number().over(Window.partitionBy("repo").orderBy(F.col("path").cast("binary"))))
    return ranked.filter(F.col("rank") <= n)


def output_paths(files: DataFrame, target_lang: str) -> DataFrame:
    """Each source file's translated path for the target language."""
    return detect_language(files).select(
        *KEY, F.lit(target_lang).alias("target_lang"),
        output_path(F.col("path"), F.lit(target_lang)).alias("output_path"))


def largest_files_topk(files: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest source files of each repository (ties by path)."""
    w = Window.partitionBy("repo").orderBy(F.col("size_bytes").desc(), F.col("path").cast("binary"))
    return (detect_language(files).select(*KEY, "language", "size_bytes")
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))


def file_size_quantiles(files: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Count, maximum, quartiles and 99th percentile of file size per language.

    ``percentile_approx`` keeps a bounded sketch per group, so a language holding
    most files costs no more memory than a small one; the rank error is at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("size_bytes", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = (detect_language(files).groupBy("language")
           .agg(F.count(F.lit(1)).alias("files"), F.max("size_bytes").alias("max_bytes"), q.alias("q")))
    return out.select("language", "files", "max_bytes",
                      *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of byte-identical source files (equal SHA-256) with two or more members."""
    fp = detect_language(files).select(*KEY, F.octet_length("content").cast("long").alias("size_bytes"),
                                       F.sha2(F.col("content"), 256).alias("sha256"))
    out = fp.groupBy("sha256").agg(
        F.first("size_bytes").alias("size_bytes"), F.count(F.lit(1)).alias("copies"),
        F.count_distinct("repo").alias("repos"),
        F.min(F.struct(F.col("repo").cast("binary").alias("r"), F.col("path").cast("binary").alias("p"),
                       "repo", "path")).alias("first"))
    return (out.filter(F.col("copies") >= 2)
            .select("sha256", "size_bytes", "copies", "repos",
                    F.col("first.repo").alias("first_repo"), F.col("first.path").alias("first_path")))
