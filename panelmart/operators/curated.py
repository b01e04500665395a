"""A clean panel: for each measure on its own, the newest valid figure of a state and day."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions import fraction_to_percent, is_valid
from panelmart.operators.crossstate import in_state_dimension
from panelmart.operators.model import panel_date
from panelmart.operators.vintage import VINTAGE_ORDER, landing_dedup
from panelmart.spec import INCOME_MEASURES, MEASURE_COLUMNS, SECTOR_MEASURES

PUBLISHED = INCOME_MEASURES | SECTOR_MEASURES


def plausible(measure: str) -> Column:
    """True for a value that can be a fraction of baseline employment: not NULL, not NaN, at most 1 in absolute value."""
    return is_valid(measure) & (F.abs(measure) <= 1)


def curated_panel(candidates: DataFrame) -> DataFrame:
    """stateFips, date, the eight measures as percentages, and `patched`: how many of them an older delivery than the newest supplied.

    One row for each state of the State dimension and day with any valid value. All maxima are partially aggregated
    before the shuffle.
    """
    order = F.struct(*VINTAGE_ORDER)
    best = [F.max(F.when(plausible(m), F.struct(order.alias("from"), F.col(m).alias("value")))).alias(m) for m in MEASURE_COLUMNS]
    rows = candidates.where(in_state_dimension("statefips")).groupBy("statefips", "date").agg(F.max(order).alias("newest"), *best)
    patched = F.lit(0)
    for m in MEASURE_COLUMNS:
        older = F.col(m).isNotNull() & ~F.col(f"{m}.from").eqNullSafe(F.col("newest"))
        patched = patched + older.cast("int")
    return rows.where(F.coalesce(*MEASURE_COLUMNS).isNotNull()).select(
        F.col("statefips").alias("stateFips"),
        "date",
        *[fraction_to_percent(f"{source}.value").alias(name) for name, source in PUBLISHED.items()],
        patched.alias("patched"),
    )


def rejected_values(state_daily: DataFrame) -> DataFrame:
    """What the clean panel leaves out, once for each landed record: row_id, file_id, line_no, measure, value and reason.

    A record without a known state or a real date is one row with a NULL measure; otherwise each NaN or impossible value is
    one. Missing values are no fault of the record.
    """
    key_fault = (
        F.when(F.col("statefips").isNull(), "no_state").when(~in_state_dimension("statefips"), "unknown_state").when(panel_date().isNull(), "bad_date")
    )
    faulty = {m: F.col(m).isNotNull() & ~plausible(m) for m in MEASURE_COLUMNS}
    values = [
        F.when(
            key_fault.isNull() & faulty[m],
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.when(F.isnan(m), "not_a_number").otherwise("out_of_range").alias("reason")),
        )
        for m in MEASURE_COLUMNS
    ]
    record = F.when(key_fault.isNotNull(), F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("float").alias("value"), key_fault.alias("reason")))
    # Copies of a record are identical, so that only the records with a fault need de-duplication.
    records = landing_dedup(state_daily.where(reduce(or_, faulty.values(), key_fault.isNotNull())))
    return records.select("row_id", "file_id", "line_no", F.inline(F.array_compact(F.array(record, *values))))
