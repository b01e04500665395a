"""Grouped quantiles.

`exact_percentiles` finds order statistics by a distributed sort: rows are
range-partitioned by (group, value), so a hot group is split across many tasks.
Each task counts its rows per group; a running sum of those counts over the
partitions gives every row's global rank without gathering a group anywhere.
Only the rows at the wanted ranks are kept and interpolated.

`rank_bounded_percentiles` is the cheap alternative: Spark's mergeable
quantile sketch (`percentile_approx`), partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: n and, for each named p, the value at position p * (n - 1) (0-based), interpolated."""
    # An explicit partition count keeps the range partitioning fixed for both
    # consumers of `ranked` (adaptive execution does not coalesce it).
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.select(*groups, F.col(value).cast("double").alias("_v"))
        .repartitionByRange(parts, *groups, "_v")
        .sortWithinPartitions(*groups, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()  # both consumers below must see the same partition and row ids
    )
    # Rows of a group are contiguous inside a partition, so the row id minus the
    # group's first id in that partition is the local rank.
    blocks = ranked.groupBy(*groups, "_pid").agg(F.count("*").alias("_cnt"), F.min("_rid").alias("_first"))
    wb = Window.partitionBy(*groups).orderBy("_pid")
    blocks = blocks.select(
        *groups,
        "_pid",
        "_first",
        "_cnt",
        (F.sum("_cnt").over(wb) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*groups)).alias("n"),
    )
    targets = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        targets.append(F.struct(F.lit(name).alias("name"), F.floor(pos).cast("long").alias("lo"), (pos - F.floor(pos)).alias("frac")))
    with_pos = ranked.join(blocks, [*groups, "_pid"]).select(
        *groups, "n", "_v", (F.col("_before") + F.col("_rid") - F.col("_first")).alias("_rank"), F.array(*targets).alias("_t")
    )
    # Keep a row only where it is needed: at the lower or upper neighbour of a target position.
    needed = with_pos.select(*groups, "n", "_v", "_rank", F.explode("_t").alias("t")).where(
        (F.col("_rank") == F.col("t.lo")) | (F.col("_rank") == F.col("t.lo") + 1)
    )
    pairs = needed.groupBy(*groups, "n", F.col("t.name").alias("name"), F.col("t.frac").alias("frac")).agg(
        F.max(F.when(F.col("_rank") == F.col("t.lo"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_rank") == F.col("t.lo") + 1, F.col("_v"))).alias("_hi"),
    )
    val = F.when(F.col("frac") == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac"))
    wide = pairs.groupBy(*groups, "n").pivot("name", list(probs)).agg(F.first(val))
    return wide.select(*groups, "n", *list(probs))


def rank_bounded_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n and, for each named p, a value of the group whose rank is within n / accuracy of ceil(p * n)."""
    ps = list(probs.values())
    agg = df.groupBy(*groups).agg(
        F.count("*").alias("n"), F.percentile_approx(F.col(value), ps, accuracy).alias("_q")
    )
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
