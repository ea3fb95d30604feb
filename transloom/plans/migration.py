"""Jobs over syntax nodes: parsing, search, mapping to Rust and Go, tests and graphs.

Each job takes a session and the folder holding the input tables. Python files
are parsed once per job on executors: a job that uses its nodes several times
writes them to the shared checkpoint folder first. Jobs needing only parse status
use a status-only pass that emits one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transloom.operators import changes, extract, files, graphs, migrate, nodes, waves
from transloom.plans.code import manifest_packages, source_texts, written_texts
from transloom.plans.mappings import resolved_mappings
from transloom.session import ensure_utc, new_run_dir
from transloom.sources.sinks import write_table
from transloom.sources.tables import Tables

KEY = ["repo", "path"]


def _python_tree(spark: SparkSession, base: str) -> DataFrame:
    return nodes.tree_nodes(nodes.python_nodes(source_texts(spark, base)))


def _written_nodes(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Nodes written once, for jobs that read them several times."""
    return write_table(found, f"{new_run_dir(spark, 'nodes')}/nodes")


def python_nodes(spark: SparkSession, base: str) -> DataFrame:
    return nodes.python_nodes(source_texts(spark, base))


def corpus_nodes(spark: SparkSession, base: str) -> DataFrame:
    return nodes.corpus_nodes(written_texts(spark, base))


def find_nodes(spark: SparkSession, base: str, kind: str = "function",
               within_kind: str | None = "class") -> DataFrame:
    """Nodes of ``kind`` inside every node of ``within_kind`` (or in all files when None)."""
    all_nodes = corpus_nodes(spark, base)
    roots = None
    if within_kind is not None:
        all_nodes = _written_nodes(spark, all_nodes)
        roots = all_nodes.filter(F.col("kind") == within_kind).select(*KEY, "node_id")
    return nodes.find_nodes(all_nodes, kind, roots)


def parse_status(spark: SparkSession, base: str) -> DataFrame:
    return nodes.parse_status(source_texts(spark, base))


def nodes_to_json(spark: SparkSession, base: str) -> DataFrame:
    return nodes.nodes_to_json(python_nodes(spark, base))


def nodes_from_json(spark: SparkSession, base: str) -> DataFrame:
    return nodes.nodes_from_json(nodes_to_json(spark, base))


def map_types(spark: SparkSession, base: str) -> DataFrame:
    return migrate.map_types(_python_tree(spark, base), resolved_mappings(spark, base))


def unmapped_types_topk(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return migrate.unmapped_types_topk(map_types(spark, base), k)


def map_stdlib(spark: SparkSession, base: str) -> DataFrame:
    return migrate.map_stdlib(_python_tree(spark, base), resolved_mappings(spark, base))


def import_usage(spark: SparkSession, base: str) -> DataFrame:
    tree = nodes.tree_nodes(_written_nodes(spark, python_nodes(spark, base)))
    return migrate.import_usage(migrate.map_stdlib(tree, resolved_mappings(spark, base)))


def map_dependencies(spark: SparkSession, base: str) -> DataFrame:
    return migrate.map_dependencies(manifest_packages(spark, base), resolved_mappings(spark, base))


def match_idioms(spark: SparkSession, base: str) -> DataFrame:
    texts = written_texts(spark, base)
    tree = nodes.tree_nodes(nodes.python_nodes(texts))
    return migrate.match_idioms(tree, extract.java_nodes(texts), Tables(spark, base).idiom_rules)


def generate_test_cases(spark: SparkSession, base: str) -> DataFrame:
    return migrate.generate_test_cases(_python_tree(spark, base), Tables(spark, base).sample_values)


def function_signatures(spark: SparkSession, base: str) -> DataFrame:
    return migrate.function_signatures(_python_tree(spark, base), resolved_mappings(spark, base))


def migration_readiness(spark: SparkSession, base: str) -> DataFrame:
    found = _written_nodes(spark, python_nodes(spark, base))
    return migrate.migration_readiness(nodes.file_status(found.withColumn("language", F.lit("python"))),
                                       migrate.map_stdlib(nodes.tree_nodes(found), resolved_mappings(spark, base)),
                                       map_dependencies(spark, base))


def class_hierarchy_depth(spark: SparkSession, base: str) -> DataFrame:
    return graphs.class_hierarchy_depth(nodes.python_classes(source_texts(spark, base)))


def import_closure(spark: SparkSession, base: str) -> DataFrame:
    found = _written_nodes(spark, python_nodes(spark, base))
    modules = found.filter(F.col("node_id") == 0)
    stdlib = migrate.map_stdlib(nodes.tree_nodes(found), resolved_mappings(spark, base))
    return graphs.import_closure(stdlib, modules.select(*KEY), modules.filter(F.col("error").isNull()).select(*KEY))


def dependency_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of Python files that import one another, directly or through others (migration units)."""
    texts = source_texts(spark, base)
    py_files = texts.filter(F.col("language") == "python").select(*KEY)
    return graphs.import_components(map_stdlib(spark, base), py_files)


def file_imports(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Python files (``repo, path``), and which of them import which (``repo, src, dst``)."""
    found = _written_nodes(spark, python_nodes(spark, base))
    stdlib = migrate.map_stdlib(nodes.tree_nodes(found), resolved_mappings(spark, base))
    files = found.filter(F.col("node_id") == 0).select(*KEY)
    return files, write_table(graphs.import_edges(stdlib, files), f"{new_run_dir(spark, 'imports')}/edges")


def migration_waves(spark: SparkSession, base: str) -> DataFrame:
    """The order in which each repository's Python files can be migrated, after the files that they import."""
    return waves.migration_waves(*file_imports(spark, base))


def translation_coverage_trend(spark: SparkSession, base: str) -> DataFrame:
    """Share of live Python functions whose annotations all have a mapping, at the end of every month.

    Each distinct content is parsed once, however many files and months it is live in.
    """
    ensure_utc(spark)
    feed = Tables(spark, base).source_files
    python = files.detect_language(feed, "python")  # before versions are hashed, ranked and shuffled
    spans = write_table(changes.live_spans(python), f"{new_run_dir(spark, 'spans')}/spans")
    texts = changes.contents_of(python, spans).select(F.lit("").alias("repo"), F.col("content_sha").alias("path"), F.lit("python").alias("language"),
                                                    files.decoded_text(F.col("content")).alias("text"))
    counts = migrate.mapped_functions(nodes.tree_nodes(nodes.python_nodes(texts)), resolved_mappings(spark, base))
    live = spans.join(counts.drop("repo").withColumnRenamed("path", "content_sha"), "content_sha")
    found = changes.month_end_totals(live, changes.last_month(feed), "target_lang", ["functions", "mapped_functions"])
    return found.select("*", (F.lit(100.0) * F.col("mapped_functions") / F.col("functions")).alias("coverage"))
