"""Jobs over the language-mapping lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transloom.operators import lookups
from transloom.session import ensure_utc, new_run_dir
from transloom.sources.sinks import write_table
from transloom.sources.tables import Tables


def resolved_mappings(spark: SparkSession, base: str) -> DataFrame:
    """Effective mappings, computed (not written): the input of the mapping joins."""
    ensure_utc(spark)
    return lookups.effective_mappings(Tables(spark, base).lang_mappings)


def effective_mappings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Resolve the mapping lookup and write the resolved table."""
    out = out_dir or new_run_dir(spark, "mappings")
    return write_table(resolved_mappings(spark, base), f"{out}/effective")


def lookup_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return lookups.lookup_conflicts(Tables(spark, base).lang_mappings)


def mapping_coverage(spark: SparkSession, base: str) -> DataFrame:
    return lookups.mapping_coverage(resolved_mappings(spark, base), Tables(spark, base).idiom_rules)
