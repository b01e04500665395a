"""What a load would change, before it is done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import fraction_to_percent
from panelmart.operators.curated import PUBLISHED
from panelmart.operators.vintage import VINTAGE_ORDER, newest_rows
from panelmart.spec import MEASURE_COLUMNS


def pending_impact(landed: DataFrame, pending: DataFrame) -> DataFrame:
    """Published figures that the `pending` candidates would add or change if they joined those that `landed`.

    Both sides are merged to a row per state and day before they are joined, so that the landed rows themselves are not shuffled for
    the join. Returns stateFips, date, series, old_pct, new_pct, change, new_day (there was no row for that state and day) and file_id,
    the pending file that the new value comes from.
    """
    key = ["statefips", "date"]
    coming = newest_rows(pending).select(*key, F.struct(*VINTAGE_ORDER).alias("_new"), *[F.col(m).alias(f"_new_{m}") for m in MEASURE_COLUMNS])
    before = newest_rows(landed).select(*key, F.struct(*VINTAGE_ORDER).alias("_old"), *MEASURE_COLUMNS)
    both = coming.join(before, key, "left").where("_old is null or _new > _old")
    figures = [
        F.struct(F.lit(name).alias("series"), fraction_to_percent(m).alias("old_pct"), fraction_to_percent(f"_new_{m}").alias("new_pct"))
        for name, m in PUBLISHED.items()
    ]
    rows = both.select(F.col("statefips").alias("stateFips"), "date", F.col("_old").isNull().alias("new_day"), F.col("_new.file_id").alias("file_id"), F.inline(F.array(*figures)))
    change = F.col("new_pct").cast("double") - F.col("old_pct").cast("double")
    return rows.where(~F.col("old_pct").eqNullSafe(F.col("new_pct"))).select(
        "stateFips", "date", "series", "old_pct", "new_pct", change.alias("change"), "new_day", "file_id"
    )
