"""Rendezvous sharding: each record goes to the shard that scores highest for its key.

A shard's score depends on the record's key, the shard's number and its weight alone, so when shards
are added, records move only into the new ones; weights set the shards' expected shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.sources.tables import materialize, new_run_dir


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (int, from 0) for ``key`` among shards with positive ``weights``; a null key is one key.

    Each shard draws a uniform number u from a hash of key and shard; the largest -weight / ln(u) wins,
    so a shard wins with a chance in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    drawn = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    scores = F.array(*(F.struct((-F.lit(float(w)) / F.ln(drawn(i))).alias("score"), F.lit(i).alias("shard"))
                       for i, w in enumerate(weights)))
    return F.array_max(scores)["shard"]


def assign_shards(rows: DataFrame, key_col: str, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Adds ``shard``, its gapless ``slot`` from 0, and ``grown_shard``: the shard if one of ``added_weight`` joined.

    Columns of these names are replaced, all others kept; repeated rows take a slot each. Slots follow the order of
    the input's partitions. They are numbered within (partition, shard) and shifted by the counts of earlier
    partitions, so no task gets a whole shard.
    """
    run = new_run_dir(rows.sparkSession, "sharding")
    placed = rows.drop("shard", "slot", "grown_shard").select(
        "*", rendezvous_shard(F.col(key_col), weights).alias("shard"),
        rendezvous_shard(F.col(key_col), [*weights, added_weight]).alias("grown_shard"),
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    placed = materialize(placed, f"{run}/placed")
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part", "shard").count().select(
        "_part", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_part", "shard").orderBy("_at")) - 1
    return (placed.withColumn("_within", within).join(starts, ["_part", "shard"])
            .withColumn("slot", F.col("_start") + F.col("_within"))
            .drop("_part", "_at", "_start", "_within"))
