"""Comparisons across states and calendar periods.

Per-day groups hold at most one row per state of the State dimension (55), so
the day-partitioned windows here are bounded by the dimension, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import calendar_quarter, is_valid
from panelmart.operators.series import valid_points
from panelmart.sources.states import STATE_FIPS


def in_state_dimension(col: str = "stateFips"):
    """True for the 55 FIPS codes of the State dimension (an IN list the scan can use)."""
    return F.col(col).isin(*STATE_FIPS)


def quarterly_summary(series: DataFrame) -> DataFrame:
    """Per (stateFips, year, quarter, series): days, mean, lowest and highest pct."""
    pts = valid_points(series)
    return pts.groupBy(
        "stateFips", F.year("date").alias("year"), calendar_quarter("date").alias("quarter"), "series"
    ).agg(
        F.count("*").alias("days"),
        F.avg(F.col("pct").cast("double")).alias("mean_pct"),
        F.min("pct").alias("min_pct"),
        F.max("pct").alias("max_pct"),
    )


def period_rollup(national: DataFrame, measure: str = "combinedEmployment") -> DataFrame:
    """Mean of a measure rolled up by (year, quarter, stateFips), (year, quarter), (year) and ()."""
    rows = national.where(is_valid(measure)).select(
        F.year("date").alias("year"), calendar_quarter("date").alias("quarter"), "stateFips", measure
    )
    level = F.lit(3) - F.grouping("year") - F.grouping("quarter") - F.grouping("stateFips")
    return rows.rollup("year", "quarter", "stateFips").agg(
        level.cast("int").alias("level"),
        F.count("*").alias("days"),
        F.avg(F.col(measure).cast("double")).alias("mean_pct"),
    ).select("year", "quarter", "stateFips", "level", "days", "mean_pct")


def cross_state_daily_stats(series: DataFrame) -> DataFrame:
    """Per (date, series) across dimension states: count, mean, sample stddev, min, max."""
    pts = valid_points(series).where(in_state_dimension())
    return pts.groupBy("date", "series").agg(
        F.count("*").alias("states"),
        F.avg(F.col("pct").cast("double")).alias("mean_pct"),
        F.stddev_samp(F.col("pct").cast("double")).alias("stddev_pct"),
        F.min("pct").alias("min_pct"),
        F.max("pct").alias("max_pct"),
    )


def state_vs_all_states(series: DataFrame) -> DataFrame:
    """Each dimension state's pct against the unweighted mean of all states that day."""
    pts = valid_points(series).where(in_state_dimension())
    w = Window.partitionBy("date", "series")
    mean = F.avg(F.col("pct").cast("double")).over(w)
    return pts.select("stateFips", "date", "series", "pct", mean.alias("all_states_mean")).withColumn(
        "diff", F.col("pct").cast("double") - F.col("all_states_mean")
    )


def state_rank_by_date(national: DataFrame, measure: str = "lowIncome") -> DataFrame:
    """Rank dimension states per day by a measure, highest first; ties share a rank."""
    rows = national.where(is_valid(measure) & in_state_dimension()).select("date", "stateFips", measure)
    w = Window.partitionBy("date").orderBy(F.col(measure).desc())
    return rows.select(
        "date",
        "stateFips",
        measure,
        F.rank().over(w).cast("int").alias("rank"),
        F.percent_rank().over(w).alias("pct_rank"),
    )


def band_spread_by_quarter(gap: DataFrame) -> DataFrame:
    """Per (stateFips, year, quarter): days, mean and largest gap between high and low income."""
    rows = gap.where(is_valid("gap_points"))
    return rows.groupBy(
        "stateFips", F.year("date").alias("year"), calendar_quarter("date").alias("quarter")
    ).agg(F.count("*").alias("days"), F.avg("gap_points").alias("mean_gap"), F.max("gap_points").alias("max_gap"))


def band_gap_ranking(spread: DataFrame, states: DataFrame) -> DataFrame:
    """Dimension states ranked within each quarter by their mean gap between high and low income, the widest first; ties share a rank."""
    rows = spread.join(F.broadcast(states.select("stateFips", "state")), "stateFips")
    widest = Window.partitionBy("year", "quarter").orderBy(F.col("mean_gap").desc())
    return rows.select("year", "quarter", "stateFips", "state", "mean_gap", F.rank().over(widest).cast("int").alias("rank"))


def weighted_index(series: DataFrame, band_counts: DataFrame) -> DataFrame:
    """Per (date, series): the mean of the dimension states' values, each weighted by its number of workers in that income band.

    `band_counts` has statefips, income_band and workers of one year. `coverage` is the share of the weights that the states with a value
    have. There is at most one weight for each state of the dimension and band, so the weights are broadcast.
    """
    name = F.create_map(*[F.lit(v) for b in ("low", "middle", "high") for v in (b, f"{b}Income")])
    weights = band_counts.where(in_state_dimension("statefips")).select(
        F.col("statefips").alias("stateFips"), name[F.col("income_band")].alias("series"), F.col("workers").cast("double").alias("weight")
    )
    weights = weights.withColumn("whole", F.sum("weight").over(Window.partitionBy("series")))
    rows = valid_points(series).join(F.broadcast(weights), ["stateFips", "series"])
    total = F.sum("weight")
    return rows.groupBy("date", "series").agg(
        F.count("*").alias("states"),
        (F.sum(F.col("weight") * F.col("pct").cast("double")) / total).alias("index_pct"),
        (total / F.max("whole")).alias("coverage"),
    )


def income_gap(national: DataFrame) -> DataFrame:
    """High minus low income in DOUBLE per row; NULL if either is NULL, NaN if either is NaN."""
    return national.select(
        "stateFips", "date", (F.col("highIncome").cast("double") - F.col("lowIncome").cast("double")).alias("gap_points")
    )


def quarter_pivot(national: DataFrame, measure: str = "lowIncome") -> DataFrame:
    """One row per (stateFips, year), one column per calendar quarter with the mean measure."""
    rows = national.where(is_valid(measure)).select(
        "stateFips", F.year("date").alias("year"), calendar_quarter("date").alias("quarter"),
        F.col(measure).cast("double").alias("v"),
    )
    wide = rows.groupBy("stateFips", "year").pivot("quarter", [1, 2, 3, 4]).agg(F.avg("v"))
    return wide.select("stateFips", "year", *[F.col(str(q)).alias(f"q{q}") for q in (1, 2, 3, 4)])


def top_by_trough(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per series, the k dimension states with the lowest trough (ties by stateFips)."""
    rows = summary.where(in_state_dimension())
    w = Window.partitionBy("series").orderBy(F.col("trough_pct").asc(), F.col("stateFips").asc())
    return (
        rows.select("series", F.row_number().over(w).cast("int").alias("position"), "stateFips", "trough_pct", "trough_date")
        .where(F.col("position") <= k)
    )


def sector_income_correlation(current_latest: DataFrame, x: str = "lowIncome", y: str = "LeisureandHospitality") -> DataFrame:
    """Per state, Pearson correlation of two measures over dates where both are valid."""
    rows = current_latest.where(is_valid(x) & is_valid(y))
    agg = rows.groupBy("stateFips").agg(
        F.count("*").alias("n"),
        F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias("_c"),
        F.stddev_pop(F.col(x).cast("double")).alias("_sx"),
        F.stddev_pop(F.col(y).cast("double")).alias("_sy"),
    )
    corr = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_c"))
    return agg.select("stateFips", "n", corr.alias("corr"))


def recovery_breadth(series: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per (date, series): dimension states with a value, how many are at or above baseline, and their share."""
    pts = valid_points(series).where(in_state_dimension())
    return pts.groupBy("date", "series").agg(
        F.count("*").alias("states"),
        F.count_if(F.col("pct") >= F.lit(threshold)).alias("recovered_states"),
    ).withColumn("share_recovered", F.col("recovered_states") / F.col("states"))
