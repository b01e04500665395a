"""Checks on landed records and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators.crossstate import in_state_dimension
from panelmart.operators.model import panel_date
from panelmart.operators.ordered import max_before, rank_in_order
from panelmart.operators.vintage import landing_dedup
from panelmart.spec import MEASURE_COLUMNS



def _micros(c: str):
    """Microseconds since the epoch of a zone-less timestamp (no session time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def file_reconciliation(state_daily: DataFrame, panel_files: DataFrame) -> DataFrame:
    """Per landed file: declared rows, distinct landed records and a status."""
    landed = state_daily.groupBy("file_id").agg(F.count_distinct("row_id").alias("landed_rows"))
    j = landed.join(panel_files.select("file_id", "declared_rows"), "file_id")
    status = (
        F.when(F.col("declared_rows").isNull(), "unknown")
        .when(F.col("landed_rows") == F.col("declared_rows"), "match")
        .when(F.col("landed_rows") < F.col("declared_rows"), "short")
        .otherwise("over")
    )
    return j.select("file_id", "declared_rows", "landed_rows", status.alias("status"))


def redelivered_files(panel_files: DataFrame) -> DataFrame:
    """Files whose exact name occurs more than once, ranked by arrival then file_id.

    A name delivered very many times is ranked over range slices, not in one task.
    """
    files = panel_files.select("file_id", "file_name", "received_at")
    ranked = rank_in_order(files, ["file_name"], [F.col("received_at").asc(), F.col("file_id").asc()])
    return ranked.where(F.col("_count") > 1).select(
        "file_id",
        "file_name",
        F.col("_rank").cast("int").alias("delivery"),
        F.col("_count").cast("int").alias("copies"),
        (F.col("_rank") > 1).alias("is_repeat"),
    )


def late_file_report(panel_files: DataFrame, slow_hours: float = 72.0) -> DataFrame:
    """Files received long after publication, or after a newer overlapping vintage had arrived.

    Superseded is decided per covered day: each file is expanded to the days of
    its coverage window, and for every (scope, day) a running maximum of
    publication time over strictly earlier arrivals is compared with the file's
    own. Two windows overlap exactly when they share a day, so no pair of files
    is ever materialized.
    """
    files = panel_files.select(
        "file_id",
        F.coalesce(F.col("scope_fips"), F.lit(-1)).alias("_scope"),
        F.col("scope_fips").isNull().alias("_all"),
        "coverage_start",
        "coverage_end",
        _micros("published_at").alias("_pub"),
        _micros("received_at").alias("_rec"),
    )
    days = files.select(
        "file_id", "_scope", "_all", "_pub", "_rec",
        # A window whose end precedes its start covers no day.
        F.explode(
            F.when(F.col("coverage_start") <= F.col("coverage_end"), F.sequence("coverage_start", "coverage_end"))
        ).alias("_day"),
    )
    # The newest publication among strictly earlier arrivals covering the same day;
    # a day covered by very many files is split over many tasks.
    earlier = max_before(days, ["_scope", "_all", "_day"], "_rec", "_pub")
    flagged = earlier.groupBy("file_id").agg(F.max((F.col("max_before") > F.col("_pub")).cast("int")).alias("_sup"))
    delay = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("received_at")) / F.lit(3_600_000_000.0)
    out = panel_files.select("file_id", delay.alias("delay_hours")).join(flagged, "file_id", "left").select(
        "file_id",
        "delay_hours",
        (F.col("delay_hours") > F.lit(slow_hours)).alias("slow"),
        F.coalesce(F.col("_sup") == 1, F.lit(False)).alias("superseded"),
    )
    return out.where(F.col("slow") | F.col("superseded"))


def panel_quality_report(state_daily: DataFrame) -> DataFrame:
    """Per landed file, over distinct records: bad dates, bad states, NULL, NaN and out-of-range measures."""
    nulls = sum((F.col(m).isNull().cast("int") for m in MEASURE_COLUMNS), F.lit(0))
    nans = sum((F.coalesce(F.isnan(m), F.lit(False)).cast("int") for m in MEASURE_COLUMNS), F.lit(0))
    oor = sum(
        (F.coalesce(~F.isnan(m) & (F.abs(m) > 1), F.lit(False)).cast("int") for m in MEASURE_COLUMNS), F.lit(0)
    )
    # Copies of a record are identical, so each is judged first and only the verdicts are shuffled.
    judged = state_daily.select(
        "row_id",
        "file_id",
        panel_date().isNull().alias("_date"),
        (F.col("statefips").isNull() | ~in_state_dimension("statefips")).alias("_state"),
        nulls.alias("_nulls"),
        nans.alias("_nans"),
        oor.alias("_oor"),
    )
    return landing_dedup(judged).groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.count_if("_date").alias("bad_date"),
        F.count_if("_state").alias("bad_state"),
        F.sum("_nulls").alias("null_measures"),
        F.sum("_nans").alias("nan_measures"),
        F.sum("_oor").alias("out_of_range"),
    )


def unknown_state_rows(state_daily: DataFrame) -> DataFrame:
    """State codes outside the State dimension (NULL its own group): records and date range."""
    # Copies of a record are identical, so filtering before de-duplication is exact and
    # only the (rare) unknown-state records are shuffled.
    rows = landing_dedup(state_daily.where(F.col("statefips").isNull() | ~in_state_dimension("statefips")))
    return rows.groupBy("statefips").agg(
        F.count("*").alias("rows"), F.min(panel_date()).alias("first_date"), F.max(panel_date()).alias("last_date")
    )


def range_violations(state_daily: DataFrame) -> DataFrame:
    """(row_id, measure, value) for every measure that is NaN or above 1 in absolute value."""
    # Violations are found first and only they are de-duplicated (copies are identical),
    # so the shuffle carries the violating values, not the whole landed table.
    long = state_daily.unpivot(["row_id"], list(MEASURE_COLUMNS), "measure", "value")
    return long.where(F.isnan("value") | (F.abs("value") > 1)).dropDuplicates(["row_id", "measure"])


def publication_lag(state_daily: DataFrame, panel_files: DataFrame) -> DataFrame:
    """Per landed file: distinct records, first and last real observation date, publication time,
    and the days from the last observation to publication (the publisher's latency)."""
    rows = landing_dedup(state_daily).select("file_id", panel_date().alias("d"))
    per_file = rows.groupBy("file_id").agg(
        F.count("*").alias("rows"), F.min("d").alias("first_date"), F.max("d").alias("last_date")
    )
    j = per_file.join(panel_files.select("file_id", "published_at"), "file_id", "left")
    return j.select(
        "file_id",
        "rows",
        "first_date",
        "last_date",
        "published_at",
        F.datediff(F.to_date("published_at"), F.col("last_date")).cast("int").alias("lag_days"),
    )
