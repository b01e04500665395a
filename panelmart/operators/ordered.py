"""The previous row of the same key in a given order, without gathering a key in one task.

A key's rows are cut into slices along the order (by row count through a range
partitioning, or by a column monotone in the order), so a key with very many
rows spreads over many window groups. Each slice gets its lag from a window over the slice; the first
row of a slice takes the last row of the key's preceding slice, found in a
small boundary table (one row per key and slice). Slices are pinned before use,
so every recomputation (a retried task, a second consumer of the plan) sees the
same cut. A descending order, with descending slices, yields the
next row instead of the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: list[str],
    slice_by: Column | None = None,
    descending: bool = False,
) -> DataFrame:
    """`df` with `_has_prev` and `prev_<v>` for each of `values`: the previous row of the same key in `order`.

    Slices come from `slice_by`, which must never decrease along `order` (never
    increase when `descending`); without it, from a range partitioning of
    (keys, order) into `spark.sql.shuffle.partitions` parts, so no slice holds more
    than about its share of the rows. That partitioning is materialized once
    (`checkpoint`, in the session's checkpoint folder) so that every consumer and
    every retried task sees the same slices. Rows equal in every order column may
    come in either order.
    """
    cols = df.columns
    if slice_by is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sliced = (
            df.repartitionByRange(parts, *[F.col(k) for k in keys], *order)
            .withColumn("_slice", F.spark_partition_id())
            .checkpoint()
        )
        descending = False
    else:
        sliced = df.withColumn("_slice", slice_by)
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    ranked = sliced.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, "_slice")).alias("_n"),
        *[F.lag(v).over(within).alias(f"_lag_{v}") for v in values],
    )
    ends = ranked.where(F.col("_rn") == F.col("_n")).select(*keys, "_slice", F.struct(*values).alias("_end"))
    slice_order = F.col("_slice").desc_nulls_last() if descending else F.col("_slice").asc_nulls_first()
    before = ends.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.col("_slice").alias("_b_slice"),
        F.lag("_end").over(Window.partitionBy(*keys).orderBy(slice_order)).alias("_before"),
    )
    # NULL keys and a NULL slice are groups of their own: match them null-safely.
    match = F.col("_slice").eqNullSafe(F.col("_b_slice"))
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    joined = ranked.join(before, match, "left")
    first = F.col("_rn") == 1
    return joined.select(
        *cols,
        F.when(first, F.col("_before").isNotNull()).otherwise(F.lit(True)).alias("_has_prev"),
        *[F.when(first, F.col(f"_before.{v}")).otherwise(F.col(f"_lag_{v}")).alias(f"prev_{v}") for v in values],
    )


def _sliced(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """`df` cut into slices along (keys, order), pinned so that every consumer sees the same ones."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(parts, *[F.col(k) for k in keys], *order)
    return cut.withColumn("_slice", F.spark_partition_id()).checkpoint()


def _with_slice_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` joined to the one row of `totals` for their keys and slice; NULL keys match each other."""
    names = [*keys, "_slice"]
    totals = totals.withColumnsRenamed({c: f"_t{c}" for c in names})
    match = F.lit(True)
    for c in names:
        match = match & F.col(c).eqNullSafe(F.col(f"_t{c}"))
    return rows.join(totals, match).drop(*[f"_t{c}" for c in names])


def max_before(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """`df` with `max_before`: the greatest `value` among rows of the same key with a strictly smaller `order`.

    Rows are first reduced to one per (key, order) value and cut into slices. Each slice takes a running maximum of its
    own rows; the maximum over all earlier slices comes from a table with one row per key and slice.
    """
    per = _sliced(df.groupBy(*keys, order).agg(F.max(value).alias("_v")), keys, [F.col(order)])
    inner = Window.partitionBy(*keys, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = per.select(*keys, order, "_slice", F.max("_v").over(inner).alias("_in"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = per.groupBy(*keys, "_slice").agg(F.max("_v").alias("_sm")).select(*keys, "_slice", F.max("_sm").over(earlier).alias("_prior"))
    scanned = _with_slice_totals(within, totals, keys).select(*keys, order, F.greatest("_in", "_prior").alias("max_before"))
    return df.join(scanned, [*keys, order], "left")


def rank_in_order(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """`df` with `_rank` (1-based position in `order` within the key) and `_count` (rows of the key).

    Rows are ranked within slices and offset by the rows of the key's earlier slices.
    """
    sliced = _sliced(df, keys, order)
    local = sliced.select("*", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)).alias("_local"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_sn")).select(
        *keys,
        "_slice",
        F.coalesce(F.sum("_sn").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_sn").over(Window.partitionBy(*keys)).alias("_count"),
    )
    return _with_slice_totals(local, totals, keys).select(*df.columns, (F.col("_local") + F.col("_offset")).alias("_rank"), "_count")
