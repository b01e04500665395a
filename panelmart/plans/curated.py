"""Publishing the clean panel, with what it leaves out in a quarantine table beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.operators import curated, vintage
from panelmart.session import new_database, new_run_dir
from panelmart.sources import read_panel_files, read_state_daily, sinks


def curated_panel_publish(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish the clean panel as `CuratedPanel` and what it leaves out as `CuratedPanelQuarantine`; return the panel as read back."""
    database = database or new_database(spark)
    landed = read_state_daily(spark, data_dir)
    tables = {
        "CuratedPanelQuarantine": curated.rejected_values(landed),
        "CuratedPanel": curated.curated_panel(vintage.vintage_candidates(landed, read_panel_files(spark, data_dir))),
    }
    for table, rows in tables.items():
        path = new_run_dir(spark, table)
        sinks.stage(rows, path)
        sinks.register(spark, sinks.qualified(database, table), path)
    return spark.table(sinks.qualified(database, "CuratedPanel"))
