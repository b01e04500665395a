"""The recovery dashboard's data, kept up to date as deliveries arrive.

Two tables are maintained: the current panel (newest vintage of each state and day) and the dashboard's long series made from it.
A delivery is merged into the months it restates and nothing else; then the dashboard's months whose panel changed are made anew. Each
dashboard month records what it was made from, so whatever a stopped run left undone is found and done by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.operators import joins, series, vintage
from panelmart.plans.ingest import CURRENT_SCHEMA, landed_files, next_batch
from panelmart.plans.months import MonthLedger, months_of
from panelmart.session import new_database, new_run_dir
from panelmart.sources import read_panel_files, read_state_daily, read_state_events, sinks
from panelmart.sources.states import state_dimension
from panelmart.spec import INCOME_BANDS, INCOME_MEASURES

DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("stateFips", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("series", T.StringType()),
        T.StructField("pct", T.FloatType()),
        T.StructField("state", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


def dashboard_rows(panel: DataFrame, events: DataFrame, states: DataFrame) -> DataFrame:
    """The income bands of a current panel as long series with state name, quarter, the latest event and the delivery they come from."""
    wide = panel.select(F.col("statefips").alias("stateFips"), "date", "file_id", "published_at", *[INCOME_MEASURES[b] for b in INCOME_BANDS])
    wide = joins.latest_event_asof(wide, events)
    percent = vintage.current_national(wide.withColumnRenamed("stateFips", "statefips"), INCOME_BANDS)
    long = series.income_series_long(percent)
    about = wide.select("stateFips", "date", "event", "file_id", "published_at")
    named = long.join(about, ["stateFips", "date"]).join(F.broadcast(states.select("stateFips", "state")), "stateFips", "left")
    return named.withColumn("quarter", F.quarter("date")).select(*DASHBOARD_SCHEMA.fieldNames())


class Dashboard:
    """The maintained panel and dashboard below `root`, published in `database` as CurrentPanel and Dashboard."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.database = spark, database
        self.panel = MonthLedger(spark, f"{root}/panel", CURRENT_SCHEMA)
        self.series = MonthLedger(spark, f"{root}/dashboard", DASHBOARD_SCHEMA)

    def apply(self, landed: DataFrame, manifest: DataFrame, batch: DataFrame) -> None:
        """Merge the deliveries in `batch` (file_id) into the months of the panel that they restate."""
        arrived = landed.join(batch, "file_id", "left_semi")
        incoming = vintage.newest_rows(vintage.vintage_candidates(arrived, manifest)).checkpoint()
        months = months_of(self.spark, incoming)
        merged = vintage.newest_rows(self.panel.read(months).unionByName(incoming))
        self.panel.replace(merged, months, batch)

    def refresh(self, events: DataFrame) -> list[int]:
        """Make the dashboard's months anew whose panel or whose events changed since; return them."""
        timeline = events.agg(F.count("*"), F.sum(F.xxhash64(*events.columns).cast("decimal(38,0)"))).first()
        now = {r.month: f"{r.run_id} {timeline[0]} {timeline[1]}" for r in self.panel.newest().collect()}
        shown = {r.month: r.source for r in self.series.newest().collect()}
        stale = sorted(m for m, source in now.items() if shown.get(m) != source)
        if stale:
            rows = dashboard_rows(self.panel.read(stale), joins.normalized_events(events), state_dimension(self.spark))
            self.series.replace(rows, stale, source=now)
        return stale

    def publish(self) -> None:
        self.panel.publish(sinks.qualified(self.database, "CurrentPanel"))
        self.series.publish(sinks.qualified(self.database, "Dashboard"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target_root: str | None = None,
    database: str | None = None,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Apply deliveries not applied before, in order of arrival, and return the published dashboard table.

    The result equals a rebuild from all files, whatever the batch sizes, stops and restarts; an older vintage that arrives late
    changes nothing that a newer one said.
    """
    board = Dashboard(spark, (target_root or new_run_dir(spark, "dashboard")).rstrip("/"), database or new_database(spark))
    landed, manifest, events = read_state_daily(spark, data_dir), read_panel_files(spark, data_dir), read_state_events(spark, data_dir)
    board.refresh(events)  # what an earlier run left
    batches = 0
    while max_batches is None or batches < max_batches:
        batch = next_batch(landed_files(landed, manifest), board.panel, files_per_batch)
        if batch is None:
            break
        board.apply(landed, manifest, batch)
        board.refresh(events)
        batches += 1
    if board.series.newest().isEmpty():  # nothing to show yet
        return spark.createDataFrame([], DASHBOARD_SCHEMA)
    board.publish()
    return spark.table(sinks.qualified(board.database, "Dashboard"))
