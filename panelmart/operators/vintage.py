"""Landed records and vintages: de-duplication, the current panel and revision history.

A (state, date) pair is restated by many files. The newest vintage wins, ordered
by the file's publication time, then arrival time, file id and line number. The
merge is a max over a struct, so it is partially aggregated before the shuffle
(a hot state or a hot file collapses map-side), idempotent and order-free.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import fraction_to_percent
from panelmart.operators.model import panel_date
from panelmart.operators.ordered import previous_in_order
from panelmart.spec import INCOME_MEASURES, MEASURE_COLUMNS, SECTOR_MEASURES

VINTAGE_ORDER: tuple[str, ...] = ("published_at", "received_at", "file_id", "line_no")
LATEST_COLUMNS: tuple[str, ...] = ("statefips", "date", *MEASURE_COLUMNS, "file_id", "published_at")
RECORDS_PER_TASK = 1_000_000


def landing_dedup(state_daily: DataFrame) -> DataFrame:
    """One row per row_id (copies of a landed record are identical); equal content under other ids is kept.

    Few records land twice, so gathering ids before the shuffle would fill a task's memory with a whole input split
    and drop next to nothing. Records are dealt out by id first, into parts of at most about `RECORDS_PER_TASK`.
    """
    parts = int(state_daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(parts, math.ceil(state_daily.count() / RECORDS_PER_TASK))
    return state_daily.repartition(parts, "row_id").dropDuplicates(["row_id"])


def vintage_candidates(state_daily: DataFrame, panel_files: DataFrame) -> DataFrame:
    """Landed rows with a state and a real date, tagged with their file's publication and arrival.

    Copies of a landed record need no removal here: they tie on every vintage
    field and carry the same values.
    """
    rows = state_daily.select(
        "file_id", "line_no", "statefips", panel_date().alias("date"), *MEASURE_COLUMNS
    ).where(F.col("statefips").isNotNull() & F.col("date").isNotNull())
    files = panel_files.select("file_id", "published_at", "received_at")
    return rows.join(files, "file_id", "left")


def latest_vintage(candidates: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Per (statefips, date), the newest vintage's `measures`, its file_id and published_at.

    Only the named measures are read and shuffled: name those that the caller needs.
    """
    winner = F.max(F.struct(*[F.col(c) for c in VINTAGE_ORDER], *[F.col(m) for m in measures]))
    return (
        candidates.groupBy("statefips", "date")
        .agg(winner.alias("w"))
        .select(
            "statefips",
            "date",
            *[F.col(f"w.{m}").alias(m) for m in measures],
            F.col("w.file_id").alias("file_id"),
            F.col("w.published_at").alias("published_at"),
        )
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """The newest vintage of each (statefips, date) with all measures and every field of the vintage order, so that it can be merged again."""
    winner = F.max(F.struct(*VINTAGE_ORDER, *MEASURE_COLUMNS)).alias("w")
    return rows.groupBy("statefips", "date").agg(winner).select("statefips", "date", "w.*")


def current_national(latest: DataFrame, names: Sequence[str] = tuple(INCOME_MEASURES), keep: Sequence[str] = ()) -> DataFrame:
    """The National fact of the current panel, or its measures in `names`: one row per state and date, percentages.

    Columns in `keep` come first, as they are.
    """
    return latest.select(
        *keep,
        F.col("statefips").alias("stateFips"),
        "date",
        *[fraction_to_percent(INCOME_MEASURES[name]).alias(name) for name in names],
    )


def current_sector(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The Sector fact of the current panel: one row per state and date, percentages. Columns in `keep` come first, as they are."""
    return latest.select(
        *keep,
        F.col("statefips").alias("stateFips"),
        "date",
        *[fraction_to_percent(src).alias(name) for name, src in SECTOR_MEASURES.items()],
    )


def _versions_by_window(candidates: DataFrame) -> DataFrame:
    """The versions of each (statefips, date), found in one shuffle of the candidates."""
    in_order = Window.partitionBy("statefips", "date").orderBy(*[F.col(c).asc_nulls_first() for c in VINTAGE_ORDER])
    changed = F.row_number().over(in_order) == 1
    for m in MEASURE_COLUMNS:
        changed = changed | ~F.col(m).eqNullSafe(F.lag(m).over(in_order))
    starts = candidates.withColumn("_starts", changed).where("_starts")
    return starts.select(
        "statefips",
        "date",
        "file_id",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
        *MEASURE_COLUMNS,
    )


def _versions_by_slices(candidates: DataFrame) -> DataFrame:
    """The same versions, with the candidates of each (statefips, date) spread over range-partitioned slices."""
    key = ["statefips", "date"]
    asc = [F.col(c).asc_nulls_first() for c in VINTAGE_ORDER]
    prev = previous_in_order(candidates, key, asc, list(MEASURE_COLUMNS))
    changed = ~F.col("_has_prev")
    for m in MEASURE_COLUMNS:
        changed = changed | ~F.col(m).eqNullSafe(F.col(f"prev_{m}"))
    starts = prev.where(changed).select(*candidates.columns)
    # The next version is the previous row in descending vintage order.
    desc = [F.col(c).desc_nulls_last() for c in VINTAGE_ORDER]
    nxt = previous_in_order(starts, key, desc, ["published_at"])
    return nxt.select(
        "statefips",
        "date",
        "file_id",
        F.col("published_at").alias("valid_from"),
        F.col("prev_published_at").alias("valid_to"),
        (~F.col("_has_prev")).alias("is_current"),
        *MEASURE_COLUMNS,
    )


def revision_history(candidates: DataFrame, most_in_a_window: int = 1_000_000) -> DataFrame:
    """Validity intervals of published values per (statefips, date).

    A candidate starts a new version when it is the first or any measure differs
    from the previous candidate in vintage order (NULL equals NULL, NaN equals NaN).
    Candidates per key grow with the number of deliveries, so they are counted
    first. Those of a key with more than `most_in_a_window` are compared over
    slices, so that no task holds all of them; the others take one shuffle.
    """
    key = ["statefips", "date"]
    often = candidates.groupBy(*key).count().where(F.col("count") > most_in_a_window).select(*key).checkpoint()
    if often.isEmpty():
        return _versions_by_window(candidates)
    rest = _versions_by_window(candidates.join(often, key, "left_anti"))
    return rest.unionByName(_versions_by_slices(candidates.join(often, key, "left_semi")))


def revision_stats(candidates: DataFrame) -> DataFrame:
    """Per (statefips, date): distinct files, first and newest emp_combined, and the revision."""
    order = [F.col(c) for c in VINTAGE_ORDER]
    agg = candidates.groupBy("statefips", "date").agg(
        F.count_distinct("file_id").alias("vintages"),
        F.min(F.struct(*order, F.col("emp_combined"))).alias("first"),
        F.max(F.struct(*order, F.col("emp_combined"))).alias("last"),
    )
    return agg.select(
        "statefips",
        "date",
        "vintages",
        F.col("first.emp_combined").alias("first_value"),
        F.col("last.emp_combined").alias("latest_value"),
        (F.col("last.emp_combined").cast("double") - F.col("first.emp_combined").cast("double")).alias("revision"),
    )
