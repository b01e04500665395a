"""Positions of rows in a total order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 33  # monotonically_increasing_id holds the row within its partition in the lower 33 bits


def in_order(rows: DataFrame, range_by: list[Column], ties: list[Column] | None = None) -> DataFrame:
    """`rows` with `at`: each row's position, from 0, in the order of `range_by` and then `ties`.

    Rows are cut into ranges, sorted there, and pinned in the checkpoint folder, so that every later use sees the same
    positions. What a range begins with comes from one count for each partition. Rows equal in every column of the order may
    come in either order.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.repartitionByRange(parts, *range_by).sortWithinPartitions(*range_by, *(ties or []))
    placed = cut.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    slices = placed.groupBy(F.shiftright("at", _BITS).alias("_slice")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = slices.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    joined = placed.join(F.broadcast(starts), F.shiftright("at", _BITS) == F.col("_slice"))
    return joined.withColumn("at", F.col("_start") + F.col("at").bitwiseAND(F.lit((1 << _BITS) - 1))).drop("_slice", "_start")
