"""Explicit schemas for the input tables and a reader that applies them.

Reading with a declared schema keeps column types stable across files and lets
the Parquet scan prune columns and push filters down without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                          T.BooleanType(), T.TimestampType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "source_files": _schema(("repo", S), ("path", S), ("op", S), ("content", BIN),
                            ("commit_sha", S), ("committed_at", TS), ("ingested_at", TS)),
    "test_outcomes": _schema(("result_id", L), ("run_id", L), ("repo", S), ("path", S),
                             ("case_no", I), ("case_name", S), ("passed", B), ("error", S),
                             ("output", S), ("time_ms", D), ("finished_at", TS)),
    "bench_timings": _schema(("timing_id", L), ("repo", S), ("function_name", S), ("side", S),
                             ("iteration", I), ("time_ms", D), ("measured_at", TS)),
    "action_log": _schema(("entry_id", L), ("scenario", S), ("run_id", L), ("step", L),
                          ("action", S), ("intensity", D), ("logged_at", TS)),
    "questions": _schema(("question_id", L), ("text", S), ("asked_at", TS)),
    "lang_mappings": _schema(("mapping_id", L), ("kind", S), ("source_lang", S),
                             ("target_lang", S), ("source_name", S), ("target_name", S),
                             ("updated_at", TS)),
    "idiom_rules": _schema(("rule_id", L), ("source_lang", S), ("target_lang", S), ("rule", S),
                           ("node_kind", S), ("description", S), ("target_template", S)),
    "sample_values": _schema(("type_name", S), ("sample_values", T.ArrayType(S))),
    "action_effects": _schema(("action", S), ("variable", S), ("delta", D)),
    "world_variables": _schema(("variable", S), ("initial_value", D), ("unit", S)),
    "metric_defs": _schema(("metric", S), ("variable", S), ("intercept", D), ("slope", D),
                           ("lower_bound", D), ("default_value", D)),
    "action_catalogue": _schema(("action", S), ("priority", I), ("summary", S)),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, d).source_files``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
