"""Bringing a translation up to date gives the translation of the newer files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from transloom.operators import changes, files
from transloom.plans import translate
from transloom.sources.tables import Tables

DAY = lambda month, day: dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)


def _rows(table):
    return {(r.repo, r.path): (r.output_path, r.status, r.error, r.code) for r in table.collect()}


def test_updates_lead_to_the_full_translation(spark, tmp_path):
    base, kept = os.path.join(data_dir(), "sf0.001"), str(tmp_path / "outputs")
    feed = Tables(spark, base).source_files

    def full(moment):
        live = files.detect_language(changes.current_files(feed, F.lit(moment)))
        return _rows(translate._translated_files(spark, base, live, "rust"))

    updates = translate.translate_changes(spark, base, DAY(5, 1), DAY(6, 15), kept=kept)
    found = {(r.repo, r.path): r for r in updates.collect()}
    assert len(found) == updates.count() and {r.change for r in found.values()} == {"added", "removed", "modified"}
    assert all((r.change == "removed") == (r.status == "removed") and (r.code is None) == (r.status != "ok") for r in found.values())
    old, new = full(DAY(5, 1)), full(DAY(6, 15))
    assert found.keys() >= {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    table = translate.kept_outputs(spark, kept, updates.select(*translate.OUTPUT_COLUMNS).schema)
    assert _rows(table.rows()) == new
    # Once more, then without any time in between: nothing changes.
    translate.translate_changes(spark, base, DAY(5, 1), DAY(6, 15), kept=kept)
    assert translate.translate_changes(spark, base, DAY(6, 15), DAY(6, 15), kept=kept).count() == 0
    assert _rows(table.rows()) == new


def test_equal_content_is_no_change(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    rows = [("r", "same.py", "upsert", b"x", "a", at(1)), ("r", "same.py", "delete", None, "b", at(3)), ("r", "same.py", "upsert", b"x", "c", at(4)),
            ("r", "new.py", "upsert", b"y", None, at(3)), ("r", "gone.py", "upsert", b"z", "a", at(1)), ("r", "gone.py", "delete", None, "b", at(4)),
            ("r", "brief.py", "upsert", b"z", "a", at(3)), ("r", "brief.py", "delete", None, "b", at(4)), ("r", "edited.py", "upsert", b"1", "a", at(1)),
            ("r", "edited.py", "upsert", b"2", "b", at(3)), ("r", "edited.py", "upsert", b"2", "b", at(3)), ("r", "later.py", "upsert", b"y", "a", at(9))]
    feed = spark.createDataFrame([(*r, r[-1]) for r in rows], "repo string, path string, op string, content binary, commit_sha string, committed_at timestamp, ingested_at timestamp")
    got = {r.path: (r.change, r.content and bytes(r.content)) for r in changes.changed_files(feed, F.lit(at(2)), F.lit(at(5))).collect()}
    assert got == {"new.py": ("added", b"y"), "gone.py": ("removed", None), "edited.py": ("modified", b"2")}


def test_odd_versions_of_live_and_changed_files(spark):
    """Rows without a repository or path, repeated rows, ties, empty files and deletes that carry content."""
    at = lambda day: dt.datetime(2026, 1, day)
    rows = [(None, "a.py", "upsert", b"1", "a", at(3)), ("r", None, "upsert", b"1", "a", at(3)), (None, "b.py", "upsert", b"1", "a", at(1)),
            (None, "b.py", "delete", None, "b", at(3)), ("r", "twice.py", "upsert", b"2", "a", at(3)), ("r", "twice.py", "upsert", b"2", "a", at(3)),
            ("r", "twice.py", "upsert", b"1", None, at(3)), ("r", "empty.py", "upsert", b"", None, at(3)), ("r", "empty.py", "upsert", b"x", None, at(1)),
            ("r", "gone.py", "upsert", b"x", "a", at(1)), ("r", "gone.py", "delete", b"y", "a", at(3)), ("r", "tie.py", "upsert", b"x", "a", at(3)),
            ("r", "tie.py", "delete", None, None, at(3)), ("r", "broken.py", "upsert", b"x", "a", at(1)), ("r", "broken.py", "upsert", None, "b", at(3))]
    feed = spark.createDataFrame([(*r, r[-1]) for r in rows], "repo string, path string, op string, content binary, commit_sha string, committed_at timestamp, ingested_at timestamp")
    live = {(r.repo, r.path): (bytes(r.content), r.commit_sha, r.committed_at, r.n_versions) for r in changes.current_files(feed).collect()}
    assert live == {("r", "twice.py"): (b"2", "a", at(3), 2), ("r", "empty.py"): (b"", None, at(3), 2), ("r", "broken.py"): (b"x", "a", at(1), 1)}
    changed = {(r.repo, r.path): (r.change, None if r.content is None else bytes(r.content)) for r in changes.changed_files(feed, F.lit(at(2)), F.lit(at(5))).collect()}
    assert changed == {(None, "a.py"): ("added", None), ("r", None): ("added", None), (None, "b.py"): ("removed", None), ("r", "twice.py"): ("added", b"2"),
                       ("r", "empty.py"): ("modified", b""), ("r", "gone.py"): ("removed", None)}
