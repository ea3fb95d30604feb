"""Jobs over the source text of the live corpus: imports, symbols, light nodes, manifests.

Each job takes a session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transloom.operators import extract, files
from transloom.plans.corpus import live_files
from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

KEY = ["repo", "path"]


def source_texts(spark: SparkSession, base: str) -> DataFrame:
    """``repo, path, language, text`` of every kept, language-mapped live file."""
    return files.detect_language(live_files(spark, base)).select(
        *KEY, "language", files.decoded_text(F.col("content")).alias("text"))


def written_texts(spark: SparkSession, base: str) -> DataFrame:
    """``source_texts`` written once, for jobs that read them several times: each reading would merge the whole feed again."""
    return write_table(source_texts(spark, base), f"{new_run_dir(spark, 'texts')}/texts")


def extract_imports(spark: SparkSession, base: str) -> DataFrame:
    return extract.extract_imports(source_texts(spark, base))


def extract_symbols(spark: SparkSession, base: str) -> DataFrame:
    return extract.extract_symbols(source_texts(spark, base))


def java_nodes(spark: SparkSession, base: str) -> DataFrame:
    return extract.java_nodes(source_texts(spark, base))


def go_nodes(spark: SparkSession, base: str) -> DataFrame:
    return extract.go_nodes(source_texts(spark, base))


def rust_nodes(spark: SparkSession, base: str) -> DataFrame:
    return extract.rust_nodes(source_texts(spark, base))


def rename_identifiers(spark: SparkSession, base: str) -> DataFrame:
    return extract.rename_identifiers(extract_symbols(spark, base))


def approx_distinct_symbols(spark: SparkSession, base: str) -> DataFrame:
    return extract.distinct_symbol_counts(extract_symbols(spark, base))


def capped_texts(spark: SparkSession, base: str, n: int) -> DataFrame:
    """Text of the first ``n`` source files of each repository by path (byte order).

    The rank filter lets Spark cut every repository to ``n`` rows on each
    partition before the shuffle, so file content of a huge repository is not
    moved beyond those rows.
    """
    src = files.detect_language(live_files(spark, base)).select(*KEY, "language", "content")
    w = Window.partitionBy("repo").orderBy(F.col("path").cast("binary"))
    capped = src.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return capped.select(*KEY, "language", "rank", files.decoded_text(F.col("content")).alias("text"))


def smoke_test_plan(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return extract.smoke_test_plan(capped_texts(spark, base, n))


def manifest_texts(spark: SparkSession, base: str) -> DataFrame:
    return files.dependency_files(live_files(spark, base)).select(
        *KEY, "manifest", files.decoded_text(F.col("content")).alias("text"))


def manifest_packages(spark: SparkSession, base: str) -> DataFrame:
    return extract.manifest_packages(manifest_texts(spark, base))
