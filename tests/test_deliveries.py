"""Deliveries enter the published tables whole, and can be taken out again."""

from pyspark.sql import functions as F

from panelmart.operators import quality
from panelmart.plans import analytics, dashboard, reference_sql, withdrawal
from panelmart.sources import read_panel_files, read_state_daily
from panelmart.streaming import deliveries
from tests.compare import assert_same_rows, duck


def test_withdrawals_one_by_one(spark, small, scratch):
    landed, manifest = read_state_daily(spark, small), read_panel_files(spark, small)
    newest = analytics.latest_vintage_panel(spark, small).groupBy("file_id").count().orderBy(F.desc("count"), "file_id")
    ids = [r.file_id for r in newest.limit(2).collect()]
    spark.sql("CREATE DATABASE IF NOT EXISTS withdrawn_panel")
    run = {"target_root": scratch, "database": "withdrawn_panel"}
    changes = [withdrawal.delivery_withdrawal(spark, small, [i], **run) for i in ids]
    assert [{r.old_file_id for r in c.select("old_file_id").distinct().collect()} for c in changes] == [{i} for i in ids]
    columns = ["statefips", "date", "emp_combined", "file_id"]
    without = analytics.vintage.latest_vintage(analytics.vintage.vintage_candidates(landed.where(~F.col("file_id").isin(ids)), manifest))
    expected = without.select(*columns).toPandas()
    assert_same_rows(spark.table("withdrawn_panel.CurrentPanel").select(*columns), expected)
    assert withdrawal.delivery_withdrawal(spark, small, ids, **run).count() == 0
    dashboard.dashboard_refresh(spark, small, **run)  # does not load them again
    assert_same_rows(spark.table("withdrawn_panel.CurrentPanel").select(*columns), expected)
    assert {r.file_id for r in dashboard.Dashboard(spark, **{"root": scratch, "database": "x"}).panel.withdrawn_files().collect()} == set(ids)


def test_deliveries_show_only_whole(spark, small, scratch):
    landed, manifest = read_state_daily(spark, small), read_panel_files(spark, small)
    parts = f"{scratch}/landing/state_daily.parquet"
    halves = [landed.where(F.abs(F.hash("row_id")) % 2 == h).repartition(3, "row_id") for h in (0, 1)]
    announced = {r.file_id: r.declared_rows for r in manifest.collect()}
    for half in halves:
        half.write.mode("append").parquet(parts)
        shown = deliveries.stream_complete_deliveries(spark, f"{scratch}/landing", small, f"{scratch}/work", files_per_trigger=1)
        for r in shown.groupBy("file_id").count().collect():
            assert r["count"] >= announced[r.file_id]
    assert_same_rows(shown, duck(small, reference_sql.STREAM_COMPLETE_DELIVERIES_SQL))
    held = deliveries.deliveries_held_back(spark, f"{scratch}/work", manifest)
    want = quality.file_reconciliation(landed, manifest).where("status in ('short', 'unknown')").select("file_id", "declared_rows", "landed_rows")
    assert_same_rows(held, want.toPandas())
