"""Mapping coverage at month ends against the live files of each month."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from compare import data_dir
from transloom.operators import changes, files, migrate, nodes
from transloom.plans import migration
from transloom.plans.mappings import resolved_mappings
from transloom.sources.tables import Tables


def test_coverage_equals_that_of_the_files_live_at_a_month_end(spark):
    base = os.path.join(data_dir(), "sf0.001")
    got = {(r.month.month, r.target_lang): (r.functions, r.mapped_functions, r.coverage) for r in migration.translation_coverage_trend(spark, base).collect()}
    for month in (3, 5):
        end = dt.datetime(2026, month + 1, 1, tzinfo=dt.timezone.utc) - dt.timedelta(microseconds=1)
        live = files.detect_language(changes.current_files(Tables(spark, base).source_files, F.lit(end)), "python")
        tree = nodes.tree_nodes(nodes.python_nodes(live.select("repo", "path", "language", files.decoded_text(F.col("content")).alias("text"))))
        known = {(r.target_lang, r.annotation) for r in migrate.type_targets(resolved_mappings(spark, base)).collect()}
        every, mapped = 0, Counter()
        for f in tree.where("kind = 'function'").collect():
            every += 1
            used = {f.type_name, *(p.type_name for p in f.params)} - {None}
            mapped.update(t for t in ("rust", "go") if all((t, a) in known for a in used))
        assert every > 0
        assert all(got[month, t] == (every, mapped[t], 100 * mapped[t] / every) for t in ("rust", "go"))


def test_month_end_totals_of_open_repeated_and_undated_spans(spark):
    month = lambda number: dt.datetime(2026, number, 1)
    spans = [("a", month(1), month(3), 2), ("a", month(2), None, 5), ("a", month(2), None, 5), ("a", None, month(2), 7),
             ("b", month(3), month(4), None), ("b", month(2), month(6), 1), (None, month(4), None, 3), ("c", month(5), None, 1)]
    table = spark.createDataFrame(spans, "name string, month timestamp, end timestamp, n int")
    got = changes.month_end_totals(table, F.lit(month(4)), "name", ["n"]).collect()
    # The span without a first month only takes its measure off, at its end.
    assert Counter((r.name, r.month.month, r.n) for r in got) == Counter([
        ("a", 1, 2), ("a", 2, 5), ("a", 3, 3), ("a", 4, 3), ("b", 2, 1), ("b", 3, 1), ("b", 4, 1), (None, 4, 3)])
