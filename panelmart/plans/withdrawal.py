"""Taking faulty deliveries back out of the published panel.

The maintained current panel (see `panelmart.plans.dashboard`) is corrected where a withdrawn delivery supplied the figures, and nowhere else. One commit
makes the corrected months visible and records the deliveries as withdrawn, so that no later refresh loads them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.operators import quality, vintage
from panelmart.plans.dashboard import Dashboard
from panelmart.plans.ingest import landed_files, next_batch
from panelmart.plans.months import MonthLedger, months_of
from panelmart.session import new_database, new_run_dir
from panelmart.sources import read_panel_files, read_state_daily, sinks
from panelmart.spec import MEASURE_COLUMNS

KEY = ["statefips", "date"]


def withdraw(panel: MonthLedger, landed: DataFrame, manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Correct the published `panel` as if `files` (file_id) had never landed; return the rows that changed.

    One row for each state and day whose figures came from a withdrawn delivery: old_file_id, new_file_id (NULL if no other delivery has that day),
    removed, and changed_measures.
    """
    files = files.select(F.col("file_id").cast("long")).distinct().checkpoint()
    gone = files.union(panel.withdrawn_files())
    lost = panel.read().join(files, "file_id", "left_semi").checkpoint()
    # only records of the days concerned are merged again
    others = landed.join(panel.committed_files(), "file_id", "left_semi").join(gone, "file_id", "left_anti")
    candidates = vintage.vintage_candidates(others, manifest).join(lost.select(*KEY), KEY, "left_semi")
    instead = vintage.newest_rows(candidates).checkpoint()
    months = months_of(panel.spark, lost)
    kept = panel.read(months).join(lost.select(*KEY), KEY, "left_anti")
    panel.replace(kept.unionByName(instead), months, files.withColumn("withdrawn", F.lit(True)))

    changed = sum(((~F.col(f"o.{m}").eqNullSafe(F.col(f"n.{m}"))).cast("int") for m in MEASURE_COLUMNS), F.lit(0))
    return lost.alias("o").join(instead.alias("n"), KEY, "left").select(
        *KEY,
        F.col("o.file_id").alias("old_file_id"),
        F.col("n.file_id").alias("new_file_id"),
        F.col("n.file_id").isNull().alias("removed"),
        changed.alias("changed_measures"),
    )


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, file_ids: Sequence[int] | None = None, target_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Bring the published panel up to date, withdraw `file_ids` from it, and return what that changed.

    Without `file_ids`, all deliveries go whose records are fewer or more than announced. Withdrawing one by one leaves
    the same panel as all together; a repeated withdrawal changes nothing.
    """
    board = Dashboard(spark, (target_root or new_run_dir(spark, "withdrawal")).rstrip("/"), database or new_database(spark))
    landed, manifest = read_state_daily(spark, data_dir), read_panel_files(spark, data_dir)
    batch = next_batch(landed_files(landed, manifest), board.panel, None)
    if batch is not None:
        board.apply(landed, manifest, batch)
    if file_ids is None:
        files = quality.file_reconciliation(landed, manifest).where(F.col("status").isin("short", "over"))
    else:
        files = spark.createDataFrame([(i,) for i in file_ids], "file_id bigint")
    changes = withdraw(board.panel, landed, manifest, files)
    if not board.panel.newest().isEmpty():
        board.panel.publish(sinks.qualified(board.database, "CurrentPanel"))
    return changes
