"""How far forecasts of recovery can be trusted: each is made from what was known then and compared with what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions import is_valid
from panelmart.operators import series, vintage
from panelmart.operators.asof import at_dates, known_values
from panelmart.spec import INCOME_BANDS, INCOME_MEASURES

RECENT_DAYS = 56  # a forecast looks at the points of so many days before its origin
LEVEL_POINTS = 7  # points whose median is a series' level
DAMPING = 0.5  # share of the recent trend that a forecast carries on


def _median(points: Column, start: int) -> Column:
    """Median pct of LEVEL_POINTS points (date, pct) from place `start`, the lower of the middle two."""
    values = F.array_sort(F.transform(F.slice(points, start, LEVEL_POINTS), lambda p: p["pct"].cast("double")))
    return F.get(values, F.floor((F.size(values) - 1) / 2).cast("int"))


def forecast(recent: Column, last: Column, target: Column) -> Column:
    """Level expected on the date `target`, from `recent` points (date, pct), newest first, and the `last` one.

    The level of the newest points plus part of the trend between them and the points two weeks before. Medians keep single faulty
    values out. Without recent points, the last known value stays.
    """
    level, earlier = _median(recent, 1), _median(recent, 2 * LEVEL_POINTS + 1)
    days = F.datediff(F.get(recent, F.lit(0))["date"], F.get(recent, F.lit(2 * LEVEL_POINTS))["date"])
    ahead = F.datediff(target, F.get(recent, F.lit(0))["date"])
    trend = F.coalesce((level - earlier) / days * ahead, F.lit(0.0))
    return F.coalesce(level + DAMPING * trend, last.cast("double"))


def forecast_backtest(candidates: DataFrame, horizon: int = 28) -> DataFrame:
    """One row per (origin, stateFips, series): the forecast from what was known at the end of a month against the value `horizon` days later.

    Returns origin, stateFips, series, last_date, last_pct, forecast_pct, actual_pct and error. Files received after an origin never
    change its forecast. The panel as known at all origins is made in one pass.
    """
    measures = [INCOME_MEASURES[b] for b in INCOME_BANDS]
    full = series.valid_points(series.income_series_long(vintage.current_national(vintage.latest_vintage(candidates, measures), INCOME_BANDS)))
    actual = full.select(F.date_sub("date", horizon).alias("origin"), "stateFips", "series", F.col("pct").alias("actual_pct"))
    actual = actual.where(F.col("origin") == F.last_day("origin"))

    known = known_values(candidates, measures)
    last = F.lit(candidates.agg(F.max("date")).first()[0])
    first = F.greatest("known_from", F.last_day("date"))  # the first month's end by which the day and its file were there
    months = F.when(first <= last, F.transform(F.sequence(F.trunc(first, "month"), last, F.expr("interval 1 month")), F.last_day))
    then = at_dates(known, months, "origin")
    wide = vintage.current_national(then, INCOME_BANDS, keep=["origin"])
    points = wide.unpivot(["origin", "stateFips", "date"], list(INCOME_BANDS), "series", "pct").where(is_valid("pct"))
    point = F.struct("date", "pct")
    seen = points.groupBy("origin", "stateFips", "series").agg(
        F.max(point).alias("last"), F.collect_list(F.when(F.col("date") > F.date_sub("origin", RECENT_DAYS), point)).alias("recent")
    )
    both = seen.withColumn("recent", F.reverse(F.array_sort("recent"))).join(actual, ["origin", "stateFips", "series"])
    made = forecast(F.col("recent"), F.col("last.pct"), F.date_add("origin", horizon))
    rows = both.select(
        "origin", "stateFips", "series", F.col("last.date").alias("last_date"), F.col("last.pct").alias("last_pct"), made.alias("forecast_pct"), "actual_pct"
    )
    return rows.withColumn("error", F.col("forecast_pct") - F.col("actual_pct").cast("double"))
