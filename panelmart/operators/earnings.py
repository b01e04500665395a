"""Annual earnings: corrections, income bands and pay distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import income_band, normalize_sector
from panelmart.operators.quantiles import exact_percentiles, rank_bounded_percentiles

EARNINGS_COLUMNS = ("record_id", "statefips", "industry", "annual_pay", "reported_at")


def band_records(earnings: DataFrame, low_below: float = 27_000.0, high_above: float = 60_000.0) -> DataFrame:
    """record_id, annual_pay and its income band."""
    return earnings.select("record_id", "annual_pay", income_band("annual_pay", low_below, high_above).alias("income_band"))


def latest_correction(earnings: DataFrame) -> DataFrame:
    """One record per (earner_id, pay_year): the latest reported (ties to the greatest record_id).

    A max over a struct: partially aggregated, so a worker with many corrections
    never gathers in one place before the shuffle.
    """
    agg = earnings.groupBy("earner_id", "pay_year").agg(
        F.max(F.struct("reported_at", "record_id", "statefips", "industry", "annual_pay")).alias("r"),
        F.count("*").alias("_n"),
    )
    return agg.select(
        "earner_id",
        "pay_year",
        F.col("r.record_id").alias("record_id"),
        F.col("r.statefips").alias("statefips"),
        F.col("r.industry").alias("industry"),
        F.col("r.annual_pay").alias("annual_pay"),
        F.col("r.reported_at").alias("reported_at"),
        (F.col("_n") - 1).alias("corrections"),
    )


def income_band_counts(current: DataFrame) -> DataFrame:
    """Per (statefips, pay_year, income_band): workers, mean pay and share of the state-year."""
    rows = current.withColumn("income_band", income_band("annual_pay")).where(
        F.col("income_band").isNotNull() & F.col("statefips").isNotNull()
    )
    agg = rows.groupBy("statefips", "pay_year", "income_band").agg(
        F.count("*").alias("workers"), F.avg("annual_pay").alias("mean_pay")
    )
    total = F.sum("workers").over(Window.partitionBy("statefips", "pay_year"))
    return agg.withColumn("share", F.col("workers") / total)


def band_transitions(current: DataFrame) -> DataFrame:
    """Per (statefips, pay_year, from_band, to_band): workers who went from one income band to the other within a year, and their share of from_band.

    to_band is 'none' for workers without a banded record in the next year. Workers of the last year aren't followed. State and year
    are those of the earlier record.
    """
    rows = current.select("earner_id", "statefips", "pay_year", income_band("annual_pay").alias("from_band")).where("from_band is not null")
    last = rows.select(F.max("pay_year")).scalar()
    following = F.lead(F.struct("pay_year", "from_band")).over(Window.partitionBy("earner_id").orderBy("pay_year"))
    moves = rows.withColumn("_next", following).where(F.col("statefips").isNotNull() & (F.col("pay_year") < last))
    to_band = F.when(F.col("_next.pay_year") == F.col("pay_year") + 1, F.col("_next.from_band")).otherwise("none")
    counts = moves.groupBy("statefips", "pay_year", "from_band", to_band.alias("to_band")).agg(F.count("*").alias("workers"))
    total = F.sum("workers").over(Window.partitionBy("statefips", "pay_year", "from_band"))
    return counts.withColumn("share", F.col("workers") / total)


def industry_band_mix(current: DataFrame) -> DataFrame:
    """Per (sector, pay_year, income_band): workers and share of the sector-year (NULL sector is a group)."""
    rows = current.select(
        normalize_sector("industry").alias("sector"), "pay_year", income_band("annual_pay").alias("income_band")
    ).where(F.col("income_band").isNotNull())
    agg = rows.groupBy("sector", "pay_year", "income_band").agg(F.count("*").alias("workers"))
    total = F.sum("workers").over(Window.partitionBy("sector", "pay_year"))
    return agg.withColumn("share", F.col("workers") / total)


def valid_pay(current: DataFrame) -> DataFrame:
    """Current records with a known state and a non-negative, non-NaN pay."""
    return current.where(
        F.col("annual_pay").isNotNull() & ~F.isnan("annual_pay") & (F.col("annual_pay") >= 0) & F.col("statefips").isNotNull()
    ).select("statefips", "pay_year", "annual_pay")


def earnings_percentiles(current: DataFrame) -> DataFrame:
    """Exact quartiles of pay per (statefips, pay_year), linear between order statistics."""
    q = exact_percentiles(valid_pay(current), ["statefips", "pay_year"], "annual_pay", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return q.withColumnRenamed("n", "workers").select("statefips", "pay_year", "workers", "p25", "p50", "p75")


def earnings_percentiles_approx(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50, p90 of pay per (statefips, pay_year): values of the data within 1% of rank."""
    q = rank_bounded_percentiles(valid_pay(current), ["statefips", "pay_year"], "annual_pay", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, accuracy)
    return q.withColumnRenamed("n", "workers").select("statefips", "pay_year", "workers", "p10", "p50", "p90")
