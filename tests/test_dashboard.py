"""The maintained dashboard equals a rebuild, whatever the batches, stops and late old vintages."""

import pytest
from pyspark.sql import functions as F

from panelmart.plans import analytics, dashboard
from panelmart.plans.months import MonthLedger
from panelmart.sources import read_panel_files, read_state_daily, read_state_events
from panelmart.sources.states import STATES
from tests.compare import assert_same_rows


def rebuilt(spark, data_dir):
    """The dashboard from separate jobs over all files."""
    long = analytics.income_series_long(spark, data_dir)
    events = analytics.timeline_context(spark, data_dir).select("stateFips", "date", "event")
    latest = analytics.latest_vintage_panel(spark, data_dir).select(F.col("statefips").alias("stateFips"), "date", "file_id", "published_at")
    names = spark.createDataFrame([(f, n) for n, _, f in STATES], "stateFips int, state string")
    joined = long.join(events, ["stateFips", "date"]).join(latest, ["stateFips", "date"]).join(names, "stateFips", "left")
    return joined.withColumn("quarter", F.quarter("date")).select(*dashboard.DASHBOARD_SCHEMA.fieldNames()).toPandas()


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_equals_rebuild(spark, odd, files_per_batch):
    assert_same_rows(dashboard.dashboard_refresh(spark, odd, files_per_batch=files_per_batch), rebuilt(spark, odd))


def test_stops_and_restarts(spark, small, scratch, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS restarted_dashboard")
    run = {"target_root": scratch, "database": "restarted_dashboard", "files_per_batch": 2}
    dashboard.dashboard_refresh(spark, small, **run, max_batches=1)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    # stopped between the panel's commit and the dashboard's, then within the write of a month
    with monkeypatch.context() as m:
        m.setattr(dashboard, "dashboard_rows", stop)
        with pytest.raises(RuntimeError):
            dashboard.dashboard_refresh(spark, small, **run)
    before = spark.table("restarted_dashboard.Dashboard").count()
    with monkeypatch.context() as m:
        m.setattr(MonthLedger, "next_seq", stop)
        with pytest.raises(RuntimeError):
            dashboard.dashboard_refresh(spark, small, **run)
    assert spark.table("restarted_dashboard.Dashboard").count() == before
    expected = rebuilt(spark, small)
    assert_same_rows(dashboard.dashboard_refresh(spark, small, **run), expected)
    ledger = dashboard.Dashboard(spark, scratch, "restarted_dashboard")
    runs = ledger.panel.marks().count()
    assert_same_rows(dashboard.dashboard_refresh(spark, small, **run), expected)
    assert ledger.panel.marks().count() == runs


def test_a_delivery_rewrites_only_its_months(spark, small, scratch):
    board = dashboard.Dashboard(spark, scratch, "default")
    landed, files, events = read_state_daily(spark, small), read_panel_files(spark, small), read_state_events(spark, small)
    ids = [r[0] for r in landed.join(files, "file_id").orderBy("received_at").select("file_id", "received_at").distinct().orderBy("received_at").select("file_id").collect()]
    touched = []
    for i in ids[:3]:
        board.apply(landed, files, spark.createDataFrame([(i,)], "file_id bigint"))
        touched.append(board.refresh(events))
        own = landed.where(F.col("file_id") == i).select(F.expr("year * 12 + month - 1").alias("m")).distinct()
        assert len(touched[-1]) <= own.count()
    assert board.refresh(events) == []
    assert set(touched[2]) < set(sum(touched, []))
    # another event timeline makes every month anew
    assert board.refresh(events.limit(3)) == sorted(set(sum(touched, [])))
