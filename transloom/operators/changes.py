"""The file change feed: validation, the live file set, merges, churn and lateness.

A feed row is one observed version of ``(repo, path)``. Versions are ranked by
``committed_at``, then ``ingested_at``, then deletes before upserts, then the
greatest ``commit_sha`` (null lowest). The live set keeps, per path, the top
version when it is an upsert.

Versions are compared by metadata (hashes, timestamps, ops). Where a job needs the
content of the top version, it travels with the ranking: the feed is read once, and
at most one version per path and partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transloom.functions.paths import in_skipped_dir, language_of
from transloom.functions.text import add_months_utc, iso_week_start, month_start_utc, strip_ws

KEY = ["repo", "path"]
CURRENT_COLUMNS = ["repo", "path", "content", "commit_sha", "committed_at", "n_versions"]


def op_norm(col: Column) -> Column:
    """The operation, stripped of white space and lower-cased."""
    return F.lower(strip_ws(col))


def with_validation(feed: DataFrame) -> DataFrame:
    """Adds ``op_norm`` and ``reason`` (null for a valid row)."""
    op = op_norm(F.col("op"))
    reason = (F.when(op.isNull() | ~op.isin("upsert", "delete"), F.lit("bad_op"))
              .when((op == "upsert") & F.col("content").isNull(), F.lit("missing_content")))
    return feed.withColumn("op_norm", op).withColumn("reason", reason)


def ingest_quarantine(feed: DataFrame) -> DataFrame:
    """Rows that fail validation, each with its reason; repeats are kept as they occur."""
    return (with_validation(feed).filter(F.col("reason").isNotNull())
            .select("repo", "path", "op", "commit_sha", "committed_at", "ingested_at", "reason"))


def valid_versions(feed: DataFrame) -> DataFrame:
    """Valid rows with their ranking fields and a fingerprint of the whole row.

    ``content_sha`` stands for the content in comparisons, so identical rows can be
    recognised without shuffling the bytes. ``vkey`` identifies a distinct row.
    """
    v = with_validation(feed).filter(F.col("reason").isNull()).drop("reason")
    v = v.withColumn("content_sha", F.sha2(F.col("content"), 256))
    v = v.withColumn("is_delete", F.col("op_norm") == "delete")
    v = v.withColumn("vkey", F.sha2(F.to_json(F.struct(
        F.col("op"), F.col("commit_sha"), F.unix_micros("committed_at").alias("c"),
        F.unix_micros("ingested_at").alias("i"), F.col("content_sha")),
        {"ignoreNullFields": "false"}), 256))
    return v


def rank_struct() -> Column:
    """Ordering of versions of one path: the greatest struct wins.

    The last two fields only make the order total for rows that tie on the rules.
    """
    return F.struct(
        F.col("committed_at").alias("committed_at"), F.col("ingested_at").alias("ingested_at"),
        F.col("is_delete").alias("is_delete"), F.col("commit_sha").isNotNull().alias("has_sha"),
        F.col("commit_sha").alias("commit_sha"), F.col("content_sha").alias("content_sha"),
        F.col("op").alias("op"))


def winners(versions: DataFrame) -> DataFrame:
    """Per path: the top version's ranking struct, its fingerprint and the distinct-version count."""
    distinct = (versions.select(*KEY, "vkey", rank_struct().alias("rk"))
                .dropDuplicates([*KEY, "vkey"]))
    best = F.max(F.struct(F.col("rk"), F.col("vkey"))).alias("best")
    return (distinct.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_versions"), best)
            .select(*KEY, "n_versions", F.col("best.rk").alias("rk"), F.col("best.vkey").alias("vkey")))


def live_sizes(feed: DataFrame) -> DataFrame:
    """``repo, path, size_bytes`` of the live file set, for jobs that read no content.

    One scan and one aggregation: only ranking fields and sizes are shuffled, at
    most one row per path and partition.
    """
    v = with_validation(feed).filter(F.col("reason").isNull())
    v = v.withColumn("content_sha", F.sha2("content", 256)).withColumn("is_delete", F.col("op_norm") == "delete")
    top = F.max(F.struct(rank_struct().alias("rk"), F.octet_length("content").cast("long").alias("size_bytes")))
    best = v.groupBy(*KEY).agg(top.alias("top"))
    return best.filter(~F.col("top.rk.is_delete")).select(*KEY, "top.size_bytes")


def attach_content(win: DataFrame, versions: DataFrame) -> DataFrame:
    """The live files with their content, and the number of versions from ``win``.

    One aggregation takes content along with the ranking, so the versions are read once and each task passes on only its
    top version of a path. Spark leaves out the join, and with it ``win``, where nothing reads the number of versions.
    """
    top = F.max(F.struct(rank_struct().alias("rk"), "content")).alias("top")
    live = versions.dropna(subset=KEY).groupBy(*KEY).agg(top).filter(~F.col("top.rk.is_delete"))
    return (live.select(*KEY, "top.content", "top.rk.commit_sha", "top.rk.committed_at")
            .join(win.filter(~F.col("rk.is_delete")).select(*KEY, "n_versions"), KEY, "left"))


def current_files(feed: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The live file set: one row per path whose top version is an upsert.

    With ``as_of``, only rows both made and delivered by then count, which
    reconstructs the set as it stood at that moment.
    """
    versions = valid_versions(feed)
    if as_of is not None:
        versions = versions.filter((F.col("committed_at") <= as_of) & (F.col("ingested_at") <= as_of))
    return attach_content(winners(versions), versions).select(*CURRENT_COLUMNS)


def changed_files(feed: DataFrame, since: Column, until: Column) -> DataFrame:
    """Paths whose live content differs between two moments: ``repo, path, change, content``.

    ``change`` is 'added', 'removed' (null content) or 'modified'. One aggregation finds the top version at both moments, the
    newer one with its content, and compares content by its hash. A file delivered again with equal content, or deleted and
    restored, is no change. Rows without a repository or path count as one file, whose content is null.
    """
    seen_by = lambda moment: (F.col("committed_at") <= moment) & (F.col("ingested_at") <= moment)
    top = lambda moment, *more: F.max(F.when(seen_by(moment), F.struct(rank_struct().alias("rk"), *more)))
    live = lambda side: F.when(~F.col(f"{side}.rk.is_delete"), F.col(f"{side}.rk.content_sha"))
    both = valid_versions(feed).groupBy(*KEY).agg(top(since).alias("old"), top(until, "content").alias("new")).select(
        *KEY, live("old").alias("before"), live("new").alias("after"), F.col("new.content").alias("content"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("modified")
    has_content = F.col("after").isNotNull() & F.col("repo").isNotNull() & F.col("path").isNotNull()
    return both.where("not (before <=> after)").select(*KEY, change.alias("change"), F.when(has_content, F.col("content")).alias("content"))


# ----------------------------------------------------------------------------------------
# Incremental merge of a batch into a kept state.
# ----------------------------------------------------------------------------------------

STATE_COLUMNS = ["repo", "path", "content", "commit_sha", "committed_at", "n_versions", "rk"]


def state_from_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Initial (state, seen) for a feed: per path the top version (tombstones kept)."""
    return merge_changes(None, None, feed)


def merge_changes(state: DataFrame | None, seen: DataFrame | None,
                  batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of feed rows to a kept state.

    ``state`` has one row per path with the top version so far (deletes kept as
    tombstones so an older upsert cannot revive a path); ``seen`` holds the
    fingerprints of all versions merged so far, so a replayed or repeated row is
    counted once. Returns the new ``(state, seen)``.
    """
    v = valid_versions(batch)
    fresh = v.select(*KEY, "vkey").dropDuplicates([*KEY, "vkey"])
    if seen is not None:
        fresh = fresh.join(seen, on=[*KEY, "vkey"], how="left_anti")
    top = winners(v.join(fresh, on=[*KEY, "vkey"], how="left_semi"))
    top = top.withColumnRenamed("n_versions", "n_new")
    batch_best = (v.select(*KEY, "vkey", "content", "commit_sha", "committed_at")
                  .join(top, on=[*KEY, "vkey"], how="inner").dropDuplicates(KEY).drop("vkey"))
    if state is None:
        new_state = batch_best.withColumnRenamed("n_new", "n_versions").select(*STATE_COLUMNS)
        return new_state, fresh
    touched = batch_best.select(*KEY)
    old = state.join(touched, on=KEY, how="left_semi")
    candidates = (old.withColumn("n_new", F.lit(0).cast("long"))
                  .unionByName(batch_best.withColumn("n_versions", F.lit(0).cast("long"))))
    w = Window.partitionBy(*KEY).orderBy(F.col("rk").desc())
    merged = (candidates
              .withColumn("total", F.sum(F.col("n_versions") + F.col("n_new")).over(Window.partitionBy(*KEY)))
              .withColumn("pos", F.row_number().over(w)).filter("pos = 1")
              .withColumn("n_versions", F.col("total")).select(*STATE_COLUMNS))
    untouched = state.join(touched, on=KEY, how="left_anti")
    return untouched.unionByName(merged), seen.unionByName(fresh)


def live_from_state(state: DataFrame) -> DataFrame:
    """The live file set held by a merge state (tombstones removed)."""
    return state.filter(~F.col("rk.is_delete")).select(*CURRENT_COLUMNS)


# ----------------------------------------------------------------------------------------
# Feed analytics.
# ----------------------------------------------------------------------------------------

def repo_churn(feed: DataFrame) -> DataFrame:
    """Additions, modifications and deletions per repository and ISO week.

    Each path's distinct versions are ordered by the version ranking; an upsert
    after nothing or after a delete is an add, after an upsert a modify; a delete
    after an upsert is a delete; other deletes are ignored.
    """
    d = (valid_versions(feed).select(*KEY, "vkey", "committed_at", rank_struct().alias("rk"), "is_delete")
         .dropDuplicates([*KEY, "vkey"]))
    prev = F.lag("is_delete").over(Window.partitionBy(*KEY).orderBy("rk"))
    d = d.withColumn("prev_delete", prev)
    kind = (F.when(~F.col("is_delete") & (F.col("prev_delete").isNull() | F.col("prev_delete")), "add")
            .when(~F.col("is_delete"), "modify")
            .when(F.col("is_delete") & (F.col("prev_delete") == F.lit(False)), "delete"))
    d = d.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return (d.groupBy("repo", iso_week_start(F.col("committed_at")).alias("week"))
            .agg(F.count_if(F.col("kind") == "add").alias("adds"),
                 F.count_if(F.col("kind") == "modify").alias("modifies"),
                 F.count_if(F.col("kind") == "delete").alias("deletes")))


def late_arrivals(feed: DataFrame, threshold_s: float = 86400.0) -> DataFrame:
    """Per repository: delivery lag of versions and how many late ones were overtaken.

    A late version is overtaken when another version of the path was made later
    yet delivered earlier. That is found with a window over versions ordered by
    ``committed_at`` (the minimum delivery time among strictly later commits), so
    no pairs of versions are ever formed.
    """
    d = (valid_versions(feed).select(*KEY, "vkey", "committed_at", "ingested_at")
         .dropDuplicates([*KEY, "vkey"]))
    d = d.withColumn("lag_s", (F.unix_micros("ingested_at") - F.unix_micros("committed_at")) / F.lit(1e6))
    later = (Window.partitionBy(*KEY).orderBy(F.unix_micros("committed_at"))
             .rangeBetween(1, Window.unboundedFollowing))
    d = d.withColumn("min_later_ingest", F.min("ingested_at").over(later))
    late = F.col("lag_s") > F.lit(float(threshold_s))
    return d.groupBy("repo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(late & (F.col("min_later_ingest") < F.col("ingested_at"))).alias("superseded_late"))


def live_spans(feed: DataFrame) -> DataFrame:
    """Stretches of months at whose end a source file is live with the same content.

    ``repo, path, language, month, end, size, content_sha``: from ``month`` up to, but not including, ``end`` (null: to
    the last month). A version becomes visible at the end of the month in which both its commit and its delivery
    have happened. Per path, a running maximum of the version ranking over those months gives the top version at
    each month end.
    """
    v = valid_versions(feed)
    v = v.withColumn("language", language_of(F.col("path"))).filter(
        F.col("language").isNotNull() & ~in_skipped_dir(F.col("path")))
    d = (v.select(*KEY, "vkey", "language", F.octet_length("content").alias("size"), "is_delete",
                  rank_struct().alias("rk"),
                  month_start_utc(F.greatest("committed_at", "ingested_at")).alias("month"))
         .dropDuplicates([*KEY, "vkey"]))
    per_month = d.groupBy(*KEY, "language", "month").agg(
        F.max(F.struct("rk", "is_delete", "size")).alias("m"))
    by_path = Window.partitionBy(*KEY).orderBy("month")
    per_month = per_month.withColumn(
        "top", F.max("m").over(by_path.rowsBetween(Window.unboundedPreceding, 0)))
    per_month = per_month.withColumn("prev_top", F.lag("top").over(by_path))
    changed = per_month.filter(F.col("prev_top").isNull() | (F.col("prev_top") != F.col("top")))
    changed = changed.select(*KEY, "language", "month", F.col("top.is_delete").alias("is_delete"),
                             F.col("top.size").alias("size"), F.col("top.rk.content_sha").alias("content_sha"))
    return changed.withColumn("end", F.lead("month").over(by_path)).filter(~F.col("is_delete")).drop("is_delete")


def month_end_totals(spans: DataFrame, last_month: Column, group: str, measures: list[str]) -> DataFrame:
    """``month``, ``group`` and the sum of each measure over the spans that cover the month, while the first is above 0.

    Each span adds its measures at its first month and takes them off after its last. Those changes are summed per
    group and month, and a running total gives the sums, so spans are never expanded over months. Both changes of a
    span come from one row, so that the spans are computed once.
    """
    start = F.struct("month", *measures)
    end = F.struct(F.col("end").alias("month"), *[(-F.col(m)).alias(m) for m in measures])
    deltas = (spans.select(group, F.explode(F.array(start, end)).alias("change")).select(group, "change.*")
              .filter(F.col("month") <= last_month)
              .groupBy(group, "month").agg(*[F.sum(m).alias(m) for m in measures]))
    in_order = Window.partitionBy(group).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    seg = (deltas.select(group, "month", *[F.sum(m).over(so_far).cast("long").alias(m) for m in measures], F.lead("month").over(in_order).alias("next"))
           .filter(F.col(measures[0]) > 0))
    last = F.coalesce(add_months_utc(F.col("next"), -1), last_month)
    day = lambda month: F.date_from_unix_date((F.unix_micros(month) / F.lit(86400 * 1_000_000)).cast("int"))
    days = F.sequence(day("month"), day(last), F.expr("INTERVAL 1 MONTH"))
    return seg.select(group, F.explode(days).alias("day"), *measures).select(
        F.timestamp_micros(F.unix_date("day").cast("long") * F.lit(86400 * 1_000_000)).alias("month"), group, *measures)


def last_month(feed: DataFrame) -> Column:
    """The month of the latest delivery, invalid rows included."""
    return feed.agg(month_start_utc(F.max("ingested_at"))).scalar()


def language_trend(feed: DataFrame) -> DataFrame:
    """Live source files and bytes per language at the end of every month."""
    spans = live_spans(feed).select("language", "month", "end", F.lit(1).alias("files"), F.col("size").alias("bytes"))
    return month_end_totals(spans, last_month(feed), "language", ["files", "bytes"])


def contents_of(feed: DataFrame, spans: DataFrame) -> DataFrame:
    """Every distinct content of the spans, once: ``content_sha, content``."""
    versions = valid_versions(feed).select("content_sha", "content")
    return versions.join(spans.select("content_sha").distinct(), "content_sha", "left_semi").dropDuplicates(["content_sha"])


__all__ = [
    "ingest_quarantine", "valid_versions", "live_sizes", "current_files", "merge_changes", "state_from_feed",
    "live_from_state", "repo_churn", "late_arrivals", "language_trend", "add_months_utc",
]
