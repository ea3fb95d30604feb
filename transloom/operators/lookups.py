"""Lookup tables: size-checked broadcasting and the language-mapping lookup jobs.

``bounded`` is the one place where a side of a join is broadcast. It counts the
rows of the tables that bound the side (the side itself by default) and
broadcasts only when they fit; otherwise Spark plans an ordinary shuffle join.
The count runs on small lookup tables only, never on a large input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.functions.text import strip_ws

# Largest lookup (in rows) that is copied to every executor.
BROADCAST_MAX_ROWS = 1_000_000

MAPPING_KEY = ["kind", "source_lang", "target_lang", "source_name"]


_COUNTS: dict[tuple[int, int], int] = {}


def _rows(df: DataFrame) -> int:
    """Row count of a lookup, remembered per session and plan (lookups are immutable inputs)."""
    key = (id(df.sparkSession), df.semanticHash())
    if key not in _COUNTS:
        _COUNTS[key] = df.count()
    return _COUNTS[key]


def bounded(side: DataFrame, proof: list[DataFrame] | None = None,
            max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when the tables bounding its size are small.

    ``proof`` lists tables whose total row count bounds the rows of ``side``
    (for example, the lookup it is derived from); without it ``side`` is counted.
    """
    total = sum(_rows(t) for t in (proof or [side]))
    return F.broadcast(side) if total <= max_rows else side


def lookup_value(one_row: DataFrame, column: str, proof: list[DataFrame],
                 max_rows: int = BROADCAST_MAX_ROWS):
    """The single value of ``column`` in a one-row lookup, as a scalar-subquery column.

    Used to attach a whole small lookup (a map or an array) to every row without
    a join. The tables in ``proof`` bound the lookup's size and are checked first.
    """
    total = sum(_rows(t) for t in proof)
    if total > max_rows:
        raise ValueError(f"lookup of {total} rows is too large to attach to every row")
    return one_row.select(column).scalar()


def effective_mappings(mappings: DataFrame) -> DataFrame:
    """One target per exact key: the latest ``updated_at`` wins, ties to the greatest id."""
    best = F.max(F.struct("updated_at", "mapping_id", "target_name"))
    agg = mappings.groupBy(*MAPPING_KEY).agg(best.alias("w"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(*MAPPING_KEY, F.col("w.target_name").alias("target_name"),
                      F.col("w.mapping_id").alias("mapping_id"), "n_rows")


def lookup_conflicts(mappings: DataFrame) -> DataFrame:
    """Keys whose rows disagree on the target or spell the name differently.

    Names are grouped after trimming and lower-casing; a group is reported when
    it holds several distinct targets or several raw spellings.
    """
    norm = F.lower(strip_ws(F.col("source_name")))
    agg = mappings.groupBy("kind", "source_lang", "target_lang", norm.alias("norm_name")).agg(
        F.array_sort(F.collect_set("source_name")).alias("raw_names"),
        F.array_sort(F.collect_set("target_name")).alias("targets"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.filter((F.size("raw_names") > 1) | (F.size("targets") > 1))


def mapping_coverage(effective: DataFrame, idioms: DataFrame) -> DataFrame:
    """Counts of type, library, package and idiom rules per language pair."""
    pair = ["source_lang", "target_lang"]
    m = effective.groupBy(*pair).agg(
        F.count_if(F.col("kind") == "type").alias("n_types"),
        F.count_if(F.col("kind") == "stdlib").alias("n_stdlib"),
        F.count_if(F.col("kind") == "package").alias("n_packages"))
    i = idioms.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_idioms"))
    out = m.join(i, pair, "full")
    return out.select(*pair, *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                               for c in ["n_types", "n_stdlib", "n_packages", "n_idioms"]])


def pair_targets(effective: DataFrame, kind: str, source_lang: str) -> DataFrame:
    """``(target_lang, source_name, target_name)`` of one kind for one source language."""
    return (effective.filter((F.col("kind") == kind) & (F.col("source_lang") == source_lang))
            .select("target_lang", "source_name", "target_name"))
