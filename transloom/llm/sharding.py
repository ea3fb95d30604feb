"""Stable shards by rendezvous hashing, with DataFrame functions only.

Every shard draws a number for a record from a hash of the record's key and the
shard; the highest one, scaled by the shard's weight, takes the record. Only the
key, the shards and their weights decide, so a shard that is added takes records
from the others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

#: Records are counted off in groups of so many, so no task numbers a whole shard.
_GROUP_BITS = 13


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (from 0) of a key; shares of the keys follow ``weights``, all above 0. Null keys share a shard."""
    bids = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        bids.append(F.struct((-float(weight) / F.ln(draw)).alias("bid"), F.lit(shard).alias("shard")))
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """``records`` with ``shard``, ``slot`` (its number in the shard, from 0 without gaps) and, for weights ``grown``, ``grown_shard``.

    Slots follow the order in which records are stored. Repeated rows share a shard and have slots of their own; an empty
    table gives an empty one. Existing columns of these names are replaced. The result is written to the shared folder.
    """
    spark = records.sparkSession
    own = [c for c in records.columns if c not in ("shard", "slot", "grown_shard")]
    moved = rendezvous_shard(F.col(key), grown) if grown else F.lit(None).cast("int")
    row = F.monotonically_increasing_id()
    placed = records.select(F.struct(*own).alias("record"), rendezvous_shard(F.col(key), weights).alias("shard"), moved.alias("grown_shard"), row.alias("row"))
    placed = write_table(placed, new_run_dir(spark, "shards") + "/t").withColumn("group", F.shiftright("row", _GROUP_BITS))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "group").count().select("shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "group").orderBy("row")) - 1
    return (placed.withColumn("place", place).join(first, ["shard", "group"])
            .select("record.*", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard"))
