"""The panel as it was known at past dates, for all of them in one pass.

Each state and day is reduced to one candidate for each month in which files arrived, so a window over a key holds at most one
row for each month, however many files restated it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.operators.vintage import VINTAGE_ORDER
from panelmart.spec import MEASURE_COLUMNS


def known_values(candidates: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """What was current for each (statefips, date) from one month's end to another's.

    Returns statefips, date, known_from (the last day of a month in which a file for the key was received), known_until (that of the
    next such month; null for the last) and the measures of the newest vintage among all files received by known_from. Files
    without an arrival time were never known.
    """
    newest = F.max(F.struct(*VINTAGE_ORDER, *measures))
    received = F.last_day(F.col("received_at").cast("date"))
    monthly = candidates.where("received_at is not null").groupBy("statefips", "date", received.alias("known_from")).agg(newest.alias("_w"))
    by_month = Window.partitionBy("statefips", "date").orderBy("known_from")
    return monthly.select(
        "statefips",
        "date",
        "known_from",
        F.lead("known_from").over(by_month).alias("known_until"),
        F.max("_w").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("_w"),
    ).select("statefips", "date", "known_from", "known_until", *[F.col(f"_w.{m}").alias(m) for m in measures])


def at_dates(known: DataFrame, dates: F.Column, name: str) -> DataFrame:
    """A copy of each row of `known` for every one of `dates` (an array) on which it was current, with that date as `name`."""
    current = F.filter(dates, lambda d: (d >= F.col("known_from")) & (F.col("known_until").isNull() | (d < F.col("known_until"))))
    return known.withColumn(name, F.explode(current)).drop("known_from", "known_until")
