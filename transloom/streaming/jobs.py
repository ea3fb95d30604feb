"""Streaming jobs: live files, repository profiles, test totals and world state.

Each job reads its table as a stream of Parquet files, removes re-deliveries
with Spark's streaming de-duplication (whose state holds keys only), and merges
every micro-batch into ``VersionedTable``s inside ``foreachBatch``. Progress
and de-duplication state live in the stream's checkpoint folder, so a stopped
job resumes where it stopped, and a replayed batch rewrites the same output.

Merges touch only the keys present in the batch: the old rows of those keys are
read with a semi-join, combined with the batch, and written as the batch's
changes. File content is never kept in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transloom.functions.paths import in_skipped_dir, language_of, manifest_of
from transloom.operators import changes, outcomes, whatif
from transloom.sources.tables import SCHEMAS
from transloom.streaming.versioned import VersionedTable

KEY = ["repo", "path"]

LIVE_SCHEMA = T.StructType([
    T.StructField("repo", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()), T.StructField("commit_sha", T.StringType()),
    T.StructField("committed_at", T.TimestampType()), T.StructField("n_versions", T.LongType()),
    T.StructField("rk", T.StructType([
        T.StructField("committed_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
        T.StructField("is_delete", T.BooleanType()), T.StructField("has_sha", T.BooleanType()),
        T.StructField("commit_sha", T.StringType()), T.StructField("content_sha", T.StringType()),
        T.StructField("op", T.StringType())])),
])


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """``table`` read as a stream from the Parquet files of ``folder`` with its declared schema.

    With ``glob``, the table is what ``folder`` holds under that name: a file, or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def _run(stream: DataFrame, handler, checkpoint: str):
    """Process everything available now, batch by batch, then stop (resumable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


# ---------------------------------------------------------------------------------------
# Live files.
# ---------------------------------------------------------------------------------------

def live_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/live", LIVE_SCHEMA, KEY)


def _fresh_versions(feed: DataFrame) -> DataFrame:
    """Valid feed rows, each distinct version once (streaming de-duplication on its fingerprint)."""
    v = changes.valid_versions(feed).withColumn("rk", changes.rank_struct())
    return v.dropDuplicates([*KEY, "vkey"])


def merge_live(spark: SparkSession, table: VersionedTable, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of fresh versions into the live table; returns (old rows, new rows) of touched paths."""
    per_path = batch.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_new"),
        F.max(F.struct("rk", "content", "commit_sha", "committed_at")).alias("b"))
    old = table.rows(before=batch_id, keep_deleted=True).join(per_path.select(*KEY), KEY, "left_semi")
    j = per_path.join(old.withColumnRenamed("content", "o_content").withColumnRenamed("commit_sha", "o_sha")
                      .withColumnRenamed("committed_at", "o_at").withColumnRenamed("rk", "o_rk"), KEY, "left")
    take_new = F.col("o_rk").isNull() | (F.col("b.rk") > F.col("o_rk"))
    new = j.select(
        *KEY,
        F.when(take_new, F.col("b.content")).otherwise(F.col("o_content")).alias("content"),
        F.when(take_new, F.col("b.commit_sha")).otherwise(F.col("o_sha")).alias("commit_sha"),
        F.when(take_new, F.col("b.committed_at")).otherwise(F.col("o_at")).alias("committed_at"),
        (F.coalesce("n_versions", F.lit(0)) + F.col("n_new")).alias("n_versions"),
        F.when(take_new, F.col("b.rk")).otherwise(F.col("o_rk")).alias("rk"))
    new = new.withColumn("deleted", F.col("rk.is_delete"))
    return old, new


def current_files_stream(spark: SparkSession, feed_folder: str, root: str, files_per_trigger: int | None = None,
                         glob: str | None = None) -> DataFrame:
    """Keep the live file set from the change feed read as a stream; returns the live table."""
    table = live_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, new = merge_live(spark, table, batch, batch_id)
        table.write(new, batch_id)

    stream = _fresh_versions(read_stream(spark, feed_folder, "source_files", files_per_trigger, glob))
    _run(stream, handle, f"{root}/_checkpoint")
    return read_live(spark, root)


def read_live(spark: SparkSession, root: str) -> DataFrame:
    return live_table(spark, root).rows().select(*changes.CURRENT_COLUMNS)


# ---------------------------------------------------------------------------------------
# Repository profiles.
# ---------------------------------------------------------------------------------------

COUNT_SCHEMA = T.StructType([
    T.StructField("repo", T.StringType()), T.StructField("facet", T.StringType()),
    T.StructField("item", T.StringType()), T.StructField("files", T.LongType()),
    T.StructField("bytes", T.LongType())])


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Per-path contributions to a repository's counts: any file, language and manifest."""
    alive = rows.filter(~F.col("deleted"))
    size = F.octet_length("content").cast("long")
    kept = ~in_skipped_dir(F.col("path"))
    any_file = alive.select("repo", F.lit("any").alias("facet"), F.lit("").alias("item"),
                            F.lit(sign).cast("long").alias("files"), F.lit(0).cast("long").alias("bytes"))
    lang = alive.filter(kept & language_of(F.col("path")).isNotNull()).select(
        "repo", F.lit("language").alias("facet"), language_of(F.col("path")).alias("item"),
        F.lit(sign).cast("long").alias("files"), (size * sign).alias("bytes"))
    man = alive.filter(kept & manifest_of(F.col("path")).isNotNull()).select(
        "repo", F.lit("manifest").alias("facet"), manifest_of(F.col("path")).alias("item"),
        F.lit(sign).cast("long").alias("files"), F.lit(0).cast("long").alias("bytes"))
    return any_file.unionByName(lang).unionByName(man)


def profile_from_counts(counts: DataFrame) -> DataFrame:
    """Repository profiles from per-(repo, facet, item) counts (repos with any live file)."""
    c = counts.filter(F.col("files") > 0)
    repos = c.filter(F.col("facet") == "any").select("repo")
    langs = c.filter(F.col("facet") == "language").groupBy("repo").agg(
        F.min_by("item", F.struct((-F.col("files")).alias("n"), F.col("item"))).alias("primary_language"),
        F.sum("files").cast("long").alias("total_files"), F.sum("bytes").cast("long").alias("total_bytes"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("item", "files")))).alias("language_distribution"))
    mans = c.filter(F.col("facet") == "manifest").groupBy("repo").agg(
        F.sort_array(F.collect_list("item")).alias("dependency_files"))
    out = repos.join(langs, "repo", "left").join(mans, "repo", "left")
    return out.select(
        "repo", F.coalesce("primary_language", F.lit("unknown")).alias("primary_language"),
        F.coalesce("total_files", F.lit(0).cast("long")).alias("total_files"),
        F.coalesce("total_bytes", F.lit(0).cast("long")).alias("total_bytes"),
        F.coalesce("dependency_files", F.array().cast("array<string>")).alias("dependency_files"),
        F.coalesce("language_distribution", F.create_map().cast("map<string,bigint>")).alias("language_distribution"))


def repo_manifest_stream(spark: SparkSession, feed_folder: str, root: str, files_per_trigger: int | None = None,
                         glob: str | None = None) -> DataFrame:
    """Keep repository profiles current from the change feed read as a stream.

    Each batch merges its versions into the live table, turns the old and new
    rows of the touched paths into count changes (-1 for what was there, +1
    for what is there now), adds them to the per-repository counts and rewrites
    the profiles of the touched repositories only.
    """
    live = live_table(spark, root)
    counts = VersionedTable(spark, f"{root}/counts", COUNT_SCHEMA, ["repo", "facet", "item"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        old, new = merge_live(spark, live, batch, batch_id)
        live.write(new, batch_id)
        written_new = live.rows(before=batch_id + 1, keep_deleted=True).join(new.select(*KEY), KEY, "left_semi")
        delta = (_contributions(old, -1).unionByName(_contributions(written_new, +1))
                 .groupBy("repo", "facet", "item").agg(F.sum("files").alias("df"), F.sum("bytes").alias("db")))
        prev = counts.rows(before=batch_id).join(delta.select("repo", "facet", "item"),
                                                 ["repo", "facet", "item"], "left_semi")
        updated = (delta.join(prev, ["repo", "facet", "item"], "left")
                   .select("repo", "facet", "item",
                           (F.coalesce("files", F.lit(0)) + F.col("df")).cast("long").alias("files"),
                           (F.coalesce("bytes", F.lit(0)) + F.col("db")).cast("long").alias("bytes"))
                   .withColumn("deleted", F.col("files") <= 0))
        counts.write(updated, batch_id)

    stream = _fresh_versions(read_stream(spark, feed_folder, "source_files", files_per_trigger, glob))
    _run(stream, handle, f"{root}/_checkpoint")
    return read_profiles(spark, root)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    counts = VersionedTable(spark, f"{root}/counts", COUNT_SCHEMA, ["repo", "facet", "item"])
    return profile_from_counts(counts.rows())


# ---------------------------------------------------------------------------------------
# Test totals.
# ---------------------------------------------------------------------------------------

CASE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("repo", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("case_no", T.IntegerType()),
    T.StructField("finished_at", T.TimestampType()), T.StructField("result_id", T.LongType()),
    T.StructField("passed", T.BooleanType())])
TOTAL_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("repo", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("total", T.LongType()),
    T.StructField("passed", T.LongType())])


def test_summary_stream(spark: SparkSession, outcomes_folder: str, root: str, files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Keep per-file and per-repository test totals current from outcomes read as a stream.

    A case's latest report (finished_at, then result_id) decides it. Each batch
    compares the touched cases' previous decision with the new one and adds the
    difference (one more case, one more or one fewer pass) to the totals.
    """
    cases = VersionedTable(spark, f"{root}/cases", CASE_SCHEMA, outcomes.CASE_KEY)
    totals = VersionedTable(spark, f"{root}/totals", TOTAL_SCHEMA, ["level", "repo", "path"])
    ck = outcomes.CASE_KEY

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.groupBy(*ck).agg(F.max(F.struct("finished_at", "result_id", "passed")).alias("b"))
        old = cases.rows(before=batch_id).join(b.select(*ck), ck, "left_semi")
        j = b.join(old.select(*ck, F.struct("finished_at", "result_id", "passed").alias("o")), ck, "left")
        win = F.when(F.col("o").isNull() | (F.col("b") > F.col("o")), F.col("b")).otherwise(F.col("o"))
        merged = j.select(*ck, win.alias("w"), "o")
        cases.write(merged.select(*ck, "w.finished_at", "w.result_id", "w.passed", F.lit(False).alias("deleted")),
                    batch_id)
        d = merged.select("repo", "path",
                          F.when(F.col("o").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dt"),
                          (F.when(F.col("w.passed") == F.lit(True), 1).otherwise(0)
                           - F.when(F.col("o.passed") == F.lit(True), 1).otherwise(0)).cast("long").alias("dp"))
        per_file = d.groupBy("repo", "path").agg(F.sum("dt").alias("dt"), F.sum("dp").alias("dp")) \
            .withColumn("level", F.lit("file"))
        per_repo = d.groupBy("repo").agg(F.sum("dt").alias("dt"), F.sum("dp").alias("dp")) \
            .withColumn("level", F.lit("repo")).withColumn("path", F.lit(None).cast("string"))
        delta = per_file.unionByName(per_repo)
        tkey = ["level", "repo", "path"]
        prev = totals.rows(before=batch_id)
        joined = delta.join(prev, [delta.level == prev.level, delta.repo == prev.repo,
                                   delta.path.eqNullSafe(prev.path)], "left")
        upd = joined.select(delta.level, delta.repo, delta.path,
                            (F.coalesce(prev.total, F.lit(0)) + delta.dt).alias("total"),
                            (F.coalesce(prev.passed, F.lit(0)) + delta.dp).alias("passed"),
                            F.lit(False).alias("deleted"))
        totals.write(upd.select(*tkey, "total", "passed", "deleted"), batch_id)

    stream = read_stream(spark, outcomes_folder, "test_outcomes", files_per_trigger, glob)
    _run(stream, handle, f"{root}/_checkpoint")
    return read_test_summary(spark, root)


def read_test_summary(spark: SparkSession, root: str) -> DataFrame:
    totals = VersionedTable(spark, f"{root}/totals", TOTAL_SCHEMA, ["level", "repo", "path"])
    t = totals.rows()
    return t.select("level", "repo", "path", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
                    outcomes.pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"))


# ---------------------------------------------------------------------------------------
# World state.
# ---------------------------------------------------------------------------------------

SUM_SCHEMA = T.StructType([
    T.StructField("scenario", T.StringType()), T.StructField("run_id", T.LongType()),
    T.StructField("variable", T.StringType()), T.StructField("total", T.DoubleType())])


def final_state_stream(spark: SparkSession, log_folder: str, effects: DataFrame, world: DataFrame, root: str,
                       files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Keep each run's world state current from the action log read as a stream.

    Entries are de-duplicated by id in the stream's state; each batch's deltas
    (action effects times intensity) are summed per run and variable and added
    to the kept sums. A run with only unknown actions is kept as a run with no
    changes (a row with a null variable).
    """
    sums = VersionedTable(spark, f"{root}/sums", SUM_SCHEMA, ["scenario", "run_id", "variable"])
    eff = whatif.bounded(whatif.distinct_effects(effects), proof=[effects])

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = batch.select("scenario", "run_id", whatif.normalise_action(F.col("action")).alias("action"),
                             F.coalesce("intensity", F.lit(1.0)).alias("intensity"))
        deltas = clean.join(eff, "action", "inner").select(
            "scenario", "run_id", "variable",
            whatif.product("unit_delta", "intensity").alias("delta"))
        marks = clean.select("scenario", "run_id", F.lit(None).cast("string").alias("variable"),
                             F.lit(0.0).alias("delta"))
        b = deltas.unionByName(marks).groupBy("scenario", "run_id", "variable").agg(whatif.total("delta").alias("d"))
        prev = sums.rows(before=batch_id)
        cond = [b.scenario == prev.scenario, b.run_id == prev.run_id, b.variable.eqNullSafe(prev.variable)]
        upd = b.join(prev, cond, "left").select(b.scenario, b.run_id, b.variable,
                                               whatif.plus(F.coalesce(prev.total, F.lit(0.0)), b.d).alias("total"),
                                               F.lit(False).alias("deleted"))
        sums.write(upd, batch_id)

    stream = read_stream(spark, log_folder, "action_log", files_per_trigger, glob).dropDuplicates(["entry_id"])
    _run(stream, handle, f"{root}/_checkpoint")
    return read_final_state(spark, root, world, effects)


def read_final_state(spark: SparkSession, root: str, world: DataFrame, effects: DataFrame) -> DataFrame:
    sums = VersionedTable(spark, f"{root}/sums", SUM_SCHEMA, ["scenario", "run_id", "variable"]).rows()
    runs = sums.select("scenario", "run_id").distinct()
    changed = sums.filter(F.col("variable").isNotNull()).select("variable", F.col("total").alias("t"))
    vars_df = whatif.variables(world, changed.select("variable"))
    dense = whatif._dense(runs, vars_df, proof=[world, effects])
    s = sums.filter(F.col("variable").isNotNull())
    value = whatif.plus(F.col("initial_value"), F.coalesce("total", F.lit(0.0)))
    return (dense.join(s, ["scenario", "run_id", "variable"], "left")
            .select("scenario", "run_id", "variable", value.alias("value")))
