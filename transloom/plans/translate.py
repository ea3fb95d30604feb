"""Jobs producing target-language text: fragments, declarations, skeletons, the
translation run, its summary, written trees and readable reports.

Each job takes a session and the folder holding the input tables. Jobs that
write files put them under a new folder of the shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transloom.operators import changes, codegen, files, nodes, reports, typeterms
from transloom.plans import quality, whatif
from transloom.plans.code import source_texts, written_texts
from transloom.plans.mappings import resolved_mappings
from transloom.session import ensure_utc, new_run_dir
from transloom.sources import filetree
from transloom.sources.sinks import write_table
from transloom.sources.tables import Tables
from transloom.streaming.versioned import VersionedTable

KEY = ["repo", "path"]
OUTPUT_COLUMNS = ["repo", "path", "target_lang", "output_path", "status", "error", "code"]
# Moment from which a translation is brought up to date when none is given.
DEFAULT_SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _python_tree(spark: SparkSession, base: str) -> DataFrame:
    return nodes.tree_nodes(nodes.python_nodes(source_texts(spark, base)))


def statement_fragments(spark: SparkSession, base: str, target: str = "rust") -> DataFrame:
    return codegen.statement_fragments(_python_tree(spark, base), resolved_mappings(spark, base), target)


def type_declarations(spark: SparkSession, base: str, target: str = "rust") -> DataFrame:
    tree = write_table(_python_tree(spark, base), f"{new_run_dir(spark, 'nodes')}/nodes")  # read twice, parsed once
    return codegen.type_declarations(tree, resolved_mappings(spark, base), target)


def file_skeletons(spark: SparkSession, base: str, target: str = "rust") -> DataFrame:
    """Skeletons of every source file that parses (files that do not are left out)."""
    corpus = nodes.corpus_nodes(written_texts(spark, base))
    sk = codegen.file_skeletons(corpus, resolved_mappings(spark, base), target)
    return sk.filter(F.col("code").isNotNull()).select(*KEY, "language", "target_lang", "code")


def translated(spark: SparkSession, base: str, target: str = "rust", max_files: int = 500) -> DataFrame:
    """The translation outputs, computed (not written).

    Files past the first ``max_files`` of their repository are 'skipped', and never parsed.
    """
    texts = written_texts(spark, base)
    first = codegen.first_files(texts, max_files)
    corpus = nodes.corpus_nodes(texts.join(first, KEY, "left_semi"))
    done = codegen.translate_corpus(corpus, resolved_mappings(spark, base), target)
    return done.unionByName(codegen.skipped_files(texts.select(*KEY).join(first, KEY, "left_anti"), target))


def translate_corpus(spark: SparkSession, base: str, target: str = "rust", max_files: int = 500,
                     out_dir: str | None = None) -> DataFrame:
    """Run the whole migration and write the outputs table."""
    out = out_dir or new_run_dir(spark, "translation")
    return write_table(translated(spark, base, target, max_files), f"{out}/outputs")


def _translated_files(spark: SparkSession, base: str, found: DataFrame, target: str) -> DataFrame:
    """Outputs of all given files (``repo, path, language, content``)."""
    texts = found.select(*KEY, "language", files.decoded_text(F.col("content")).alias("text"))
    return codegen.translate_corpus(nodes.corpus_nodes(texts), resolved_mappings(spark, base), target)


def kept_outputs(spark: SparkSession, folder: str, schema) -> VersionedTable:
    """The outputs table that ``translate_changes`` keeps in ``folder``; each update adds only the rows that it changes."""
    return VersionedTable(spark, folder, schema, KEY, compact_every=7)


def translate_changes(spark: SparkSession, base: str, since: dt.datetime = DEFAULT_SINCE, until: dt.datetime | None = None,
                      target: str = "rust", language: str | None = None, kept: str | None = None) -> DataFrame:
    """Bring a translation as of ``since`` up to ``until`` (by default the last delivery): one row per file that differs.

    Only changed files are parsed and translated. Rows of the outputs table in the folder ``kept`` are replaced or, for
    files that are gone, retired; a new folder first gets the whole translation as of ``since``. Updates are stored
    under their moment, so a repeated run writes the same rows again and changes nothing.
    """
    ensure_utc(spark)
    feed = files.detect_language(Tables(spark, base).source_files, language)
    last = F.max(F.unix_micros("ingested_at"))
    micros = lambda moment: round(moment.timestamp() * 1_000_000)
    start, end = micros(since), Tables(spark, base).source_files.agg(last).first()[0] if until is None else micros(until)
    moment = lambda value: F.timestamp_micros(F.lit(value))
    run = new_run_dir(spark, "translate_changes")
    found = write_table(changes.changed_files(feed, moment(start), moment(end)), f"{run}/changed")
    done = _translated_files(spark, base, files.detect_language(found.where("change != 'removed'")), target).join(found.select(*KEY, "change"), KEY)
    gone = codegen.skipped_files(found.where("change = 'removed'"), target).withColumns({"status": F.lit("removed"), "change": F.lit("removed")})
    updates = write_table(done.unionByName(gone).select("repo", "path", "target_lang", "output_path", "change", "status", "error", "code"), f"{run}/updates")

    table = kept_outputs(spark, kept or f"{run}/outputs", updates.select(*OUTPUT_COLUMNS).schema)
    if table.is_new():
        live = files.detect_language(changes.current_files(feed, moment(start))).select(*KEY, "language", "content")
        before = write_table(live, f"{run}/before")  # read twice, merged once
        table.write(_translated_files(spark, base, before, target).withColumn("deleted", F.lit(False)), start // 1_000_000)
    if end != start:
        table.write(updates.withColumn("deleted", F.col("change") == "removed"), -(-end // 1_000_000))
    return updates


def run_summary(spark: SparkSession, base: str, target: str = "rust") -> DataFrame:
    return codegen.run_summary(translate_corpus(spark, base, target))


def write_source_tree(spark: SparkSession, base: str, target: str = "rust", root: str | None = None) -> DataFrame:
    """Write every translated file under ``root`` (a new shared folder by default)."""
    run = new_run_dir(spark, "source_tree")
    outputs = translate_corpus(spark, base, target, out_dir=f"{run}/translation").filter(F.col("status") == "ok")
    result = filetree.write_source_tree(outputs, root or f"{run}/tree")
    return write_table(result, f"{run}/written")


def map_generic_types(spark: SparkSession, base: str) -> DataFrame:
    return typeterms.map_generic_types(_python_tree(spark, base), resolved_mappings(spark, base))


def class_fields(spark: SparkSession, base: str) -> DataFrame:
    return typeterms.class_fields(_python_tree(spark, base), resolved_mappings(spark, base))


def report_text(spark: SparkSession, base: str) -> DataFrame:
    """Readable lines for run summaries, test summaries, benchmarks and scenario rankings."""
    return reports.report_text(
        runs=run_summary(spark, base),
        tests=quality.test_summary(spark, base),
        benchmarks=quality.benchmark_speedup(spark, base),
        rankings=whatif.rank_scenarios(spark, base))
