"""A keyed table updated by streaming micro-batches, exactly once across restarts.

Micro-batch ``N`` writes the rows it changes (upserts and tombstones) to its own
folder ``<root>/batches/batch_id=N``, overwriting it. The table as of batch
``N`` is, per key, the row of the highest batch id ``<= N``. A batch reads only
batches ``< N``, so when Spark replays a batch after a failure (same id, same
input) it rebuilds the same folder and the result is unchanged.

Every ``compact_every`` batches the table as of that batch (tombstones
included) is written once more as a snapshot ``<root>/snapshots/upto=N``.
Readers start from the latest snapshot below the batch they need and add only
the batch folders after it, so read cost stays bounded as batches accumulate.
A replayed batch never reads its own snapshot, and rewrites it identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Batches between snapshots.
COMPACT_EVERY = 25


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


class VersionedTable:
    """A table of ``schema`` keyed by ``key`` with a boolean ``deleted`` tombstone column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str],
                 compact_every: int | None = None):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.compact_every = COMPACT_EVERY if compact_every is None else compact_every
        self.schema = T.StructType(list(schema.fields) + [T.StructField("deleted", T.BooleanType())])
        self._read_schema = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])

    @property
    def _batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def _snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def is_new(self) -> bool:
        """Whether nothing has been written yet."""
        return not _exists(self.spark, self._batches)

    def _snapshot_ids(self) -> list[int]:
        """Ids of complete snapshots (listing a handful of folder names on the driver)."""
        if not _exists(self.spark, self._snapshots):
            return []
        p, fs = _fs(self.spark, self._snapshots)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("upto=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _versions(self, before: int | None, snapshot_before: int | None = None) -> DataFrame:
        """Snapshot and batch rows that make up the table as of ``before`` (exclusive),
        starting from a snapshot below ``snapshot_before`` (default ``before``)."""
        limit = before if snapshot_before is None else snapshot_before
        snaps = [s for s in self._snapshot_ids() if limit is None or s < limit]
        start = snaps[-1] if snaps else None
        parts = []
        if start is not None:
            snap = self.spark.read.schema(self.schema).parquet(f"{self._snapshots}/upto={start}")
            parts.append(snap.withColumn("batch_id", F.lit(start).cast("long")))
        if _exists(self.spark, self._batches):
            b = self.spark.read.schema(self._read_schema).parquet(self._batches)
            if start is not None:
                b = b.filter(F.col("batch_id") > F.lit(start))
            if before is not None:
                b = b.filter(F.col("batch_id") < F.lit(before))
            parts.append(b)
        if not parts:
            return self.spark.createDataFrame([], self._read_schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def rows(self, before: int | None = None, keep_deleted: bool = False,
             snapshot_before: int | None = None) -> DataFrame:
        """Latest row per key over batches ``< before`` (all batches when None)."""
        df = self._versions(before, snapshot_before)
        cols = [c for c in self.schema.names if c not in self.key]
        latest = df.groupBy(*self.key).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
        out = latest.select(*self.key, *[F.col(f"r.{c}").alias(c) for c in cols])
        return out if keep_deleted else out.filter(~F.col("deleted")).drop("deleted")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write the rows changed by ``batch_id`` (with ``deleted``), replacing any earlier attempt;
        every ``compact_every`` batches also write a snapshot of the table as of this batch."""
        changes.select(*self.schema.names).write.mode("overwrite").parquet(f"{self._batches}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            # Built from older snapshots only, so a replay never reads the folder it rewrites.
            snap = self.rows(before=batch_id + 1, keep_deleted=True, snapshot_before=batch_id)
            snap.write.mode("overwrite").parquet(f"{self._snapshots}/upto={batch_id}")
