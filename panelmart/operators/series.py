"""Long series and per-series calculations over the current panel.

The current panel holds at most one row per (state, date), so a window
partitioned by state and series holds at most one row per calendar day of the
panel's span, however many files or vintages were landed. Every window here
is therefore bounded by the calendar, not by data volume or key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import is_valid
from panelmart.spec import INCOME_BANDS, SECTORS

SERIES_KEY = ["stateFips", "series"]


def series_long(fact: DataFrame, measures) -> DataFrame:
    """stateFips, date, series, pct: one row per fact row and measure (NULL and NaN kept)."""
    return fact.unpivot(["stateFips", "date"], list(measures), "series", "pct")


def income_series_long(national: DataFrame) -> DataFrame:
    """The three income bands of a National fact as long series."""
    return series_long(national, INCOME_BANDS)


def sector_series_long(sector: DataFrame) -> DataFrame:
    """The four industries of a Sector fact as long series."""
    return series_long(sector, SECTORS)


def valid_points(series: DataFrame) -> DataFrame:
    """Rows of a long series whose pct is neither NULL nor NaN."""
    return series.where(is_valid("pct"))


def _day(c="date"):
    return F.unix_date(F.col(c))


def recovery_summary(series: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per (stateFips, series): trough (lowest pct, earliest date on ties), latest point, recovered flag."""
    pts = valid_points(series)
    agg = pts.groupBy(*SERIES_KEY).agg(
        F.min(F.struct("pct", "date")).alias("t"),
        F.max(F.struct("date", "pct")).alias("l"),
    )
    return agg.select(
        *SERIES_KEY,
        F.col("t.date").alias("trough_date"),
        F.col("t.pct").alias("trough_pct"),
        F.col("l.date").alias("latest_date"),
        F.col("l.pct").alias("latest_pct"),
        (F.col("l.pct") >= F.lit(threshold)).alias("recovered"),
    )


def recovery_date(series: DataFrame, summary: DataFrame) -> DataFrame:
    """First date after the trough with pct >= 0, and the days it took."""
    pts = valid_points(series).where(F.col("pct") >= 0).select(*SERIES_KEY, F.col("date").alias("_d"))
    joined = summary.select(*SERIES_KEY, "trough_date").join(pts, SERIES_KEY, "left")
    first = joined.groupBy(*SERIES_KEY, "trough_date").agg(
        F.min(F.when(F.col("_d") > F.col("trough_date"), F.col("_d"))).alias("recovered_on")
    )
    return first.select(
        *SERIES_KEY,
        "trough_date",
        "recovered_on",
        F.datediff("recovered_on", "trough_date").cast("int").alias("days_to_recover"),
    )


def first_below_threshold(series: DataFrame, threshold: float = -10.0) -> DataFrame:
    """Per (stateFips, series): earliest date with pct below the threshold and its pct."""
    pts = valid_points(series)
    agg = pts.groupBy(*SERIES_KEY).agg(
        F.min(F.when(F.col("pct") < F.lit(threshold), F.struct("date", "pct"))).alias("f")
    )
    return agg.select(*SERIES_KEY, F.col("f.date").alias("first_below"), F.col("f.pct").alias("pct_then"))


def trend_slope(series: DataFrame, summary: DataFrame, window_days: int = 180) -> DataFrame:
    """OLS slope of pct on days since the trough within [trough, trough + window], times 30."""
    pts = valid_points(series)
    s = summary.select(*SERIES_KEY, "trough_date")
    j = pts.join(s, SERIES_KEY).where(
        (F.col("date") >= F.col("trough_date")) & (F.col("date") <= F.date_add("trough_date", window_days))
    )
    x = F.datediff("date", "trough_date").cast("double")
    agg = j.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"),
        F.covar_pop(x, F.col("pct").cast("double")).alias("cxy"),
        F.var_pop(x).alias("vx"),
    )
    counts = s.join(agg, SERIES_KEY, "left")
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx") * 30.0)
    return counts.select(*SERIES_KEY, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), slope.alias("slope_30d"))


def rolling_mean(series: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of pct over the calendar days [date - days + 1, date] and the rows it used."""
    pts = valid_points(series)
    w = Window.partitionBy(*SERIES_KEY).orderBy(_day()).rangeBetween(-(days - 1), 0)
    return pts.select(
        *SERIES_KEY,
        "date",
        F.avg(F.col("pct").cast("double")).over(w).alias("mean_7d"),
        F.count("pct").over(w).cast("int").alias("n_days"),
    )


def lagged_change(series: DataFrame, days: int = 7) -> DataFrame:
    """pct against the same series exactly `days` calendar days earlier."""
    pts = valid_points(series)
    w = Window.partitionBy(*SERIES_KEY).orderBy(_day()).rangeBetween(-days, -days)
    prev = F.first("pct").over(w)
    return pts.select(*SERIES_KEY, "date", prev.alias("prev_pct"), "pct").select(
        *SERIES_KEY,
        "date",
        "prev_pct",
        (F.col("pct").cast("double") - F.col("prev_pct").cast("double")).alias("change"),
    )


def drawdown(series: DataFrame) -> DataFrame:
    """Running peak of pct up to each date and the (non-positive) distance below it."""
    pts = valid_points(series)
    w = Window.partitionBy(*SERIES_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("pct").over(w)
    return pts.select(*SERIES_KEY, "date", "pct", peak.alias("running_peak")).select(
        *SERIES_KEY,
        "date",
        "running_peak",
        (F.col("pct").cast("double") - F.col("running_peak").cast("double")).alias("drawdown"),
    )


def longest_decline_run(series: DataFrame) -> DataFrame:
    """Longest streak of consecutive decline days (pct below the previous calendar day's)."""
    pts = valid_points(series)
    w = Window.partitionBy(*SERIES_KEY).orderBy(_day()).rangeBetween(-1, -1)
    flagged = pts.select(*SERIES_KEY, "date", (F.col("pct") < F.first("pct").over(w)).alias("_dec"))
    dec = flagged.where(F.col("_dec"))
    wr = Window.partitionBy(*SERIES_KEY).orderBy("date")
    # Consecutive dates share (day number - rank): the classic gaps-and-islands key.
    runs = dec.withColumn("_grp", _day() - F.row_number().over(wr)).groupBy(*SERIES_KEY, "_grp").agg(
        F.count("*").alias("len"), F.min("date").alias("s"), F.max("date").alias("e")
    )
    best = runs.groupBy(*SERIES_KEY).agg(
        F.max(F.struct(F.col("len"), F.negative(F.unix_date("s")).alias("neg"), F.col("s"), F.col("e"))).alias("b")
    )
    keys = pts.select(*SERIES_KEY).distinct()
    return keys.join(best, SERIES_KEY, "left").select(
        *SERIES_KEY,
        F.coalesce(F.col("b.len"), F.lit(0)).cast("int").alias("decline_days"),
        F.col("b.s").alias("run_start"),
        F.col("b.e").alias("run_end"),
    )


def days_below_baseline(series: DataFrame) -> DataFrame:
    """Per (stateFips, series, year): observed days and days with pct below 0."""
    pts = valid_points(series)
    return pts.groupBy(*SERIES_KEY, F.year("date").alias("year")).agg(
        F.count("*").alias("days_observed"),
        F.count_if(F.col("pct") < 0).alias("days_below"),
    )


def anomaly_zscore(series: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Day-over-day moves whose z-score within their (stateFips, series) exceeds the limit."""
    pts = valid_points(series)
    w = Window.partitionBy(*SERIES_KEY).orderBy(_day()).rangeBetween(-1, -1)
    moves = pts.select(
        *SERIES_KEY,
        "date",
        (F.col("pct").cast("double") - F.first("pct").over(w).cast("double")).alias("move"),
    ).where(F.col("move").isNotNull())
    stats = moves.groupBy(*SERIES_KEY).agg(F.avg("move").alias("_m"), F.stddev_samp("move").alias("_s"))
    z = (F.col("move") - F.col("_m")) / F.col("_s")
    return (
        moves.join(stats, SERIES_KEY)
        .where(F.col("_s").isNotNull() & (F.col("_s") != 0))
        .select(*SERIES_KEY, "date", "move", z.alias("z"))
        .where(F.abs("z") > F.lit(z_limit))
    )


def calendar_fill_forward(national: DataFrame, measures) -> DataFrame:
    """Gap-free daily calendar per state, each measure carried forward from its last valid value."""
    span = national.groupBy("stateFips").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select("stateFips", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    obs = national.select("stateFips", "date", F.lit(True).alias("observed"), *measures)
    grid = days.join(obs, ["stateFips", "date"], "left")
    w = Window.partitionBy("stateFips").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    carried = [
        F.last(F.when(is_valid(m), F.col(m)), ignorenulls=True).over(w).alias(m) for m in measures
    ]
    return grid.select(
        "stateFips", "date", F.coalesce(F.col("observed"), F.lit(False)).alias("observed"), *carried
    )


def linear_interpolation_fill(series: DataFrame) -> DataFrame:
    """Every calendar day between a series' first and last valid point, gaps filled linearly."""
    pts = valid_points(series).select(*SERIES_KEY, "date", F.col("pct").cast("double").alias("v"))
    span = pts.groupBy(*SERIES_KEY).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select(*SERIES_KEY, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    grid = days.join(pts, [*SERIES_KEY, "date"], "left")
    # Both neighbours are running frames (the next valid point is a running frame in
    # reverse date order), so each row costs O(1) instead of a scan to the end.
    before = Window.partitionBy(*SERIES_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*SERIES_KEY).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    point = F.when(F.col("v").isNotNull(), F.struct(_day().alias("d"), F.col("v").alias("v")))
    prev = F.last(point, True).over(before)
    nxt = F.last(point, True).over(after)
    g = grid.select(*SERIES_KEY, "date", "v", prev.alias("p"), nxt.alias("n"))
    frac = (_day() - F.col("p.d")) / (F.col("n.d") - F.col("p.d"))
    interp = F.col("p.v") + (F.col("n.v") - F.col("p.v")) * frac
    return g.select(
        *SERIES_KEY,
        "date",
        F.coalesce(F.col("v"), interp).alias("value"),
        F.col("v").isNull().alias("interpolated"),
    )


def month_end_values(national: DataFrame, measures) -> DataFrame:
    """Per (stateFips, year, month): the last observed day and its measures as they are."""
    agg = national.groupBy(
        "stateFips", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.max(F.struct("date", *measures)).alias("r"))
    return agg.select(
        "stateFips", "year", "month", F.col("r.date").alias("date"), *[F.col(f"r.{m}").alias(m) for m in measures]
    )
