"""Physical plans have the shape the jobs are designed for."""

import re

import pytest
from pyspark.sql import functions as F

from panelmart.operators import curated, pending, quality, vintage
from panelmart.plans import analytics, ingest
from panelmart.plans.ledger import FileLedger
from panelmart.spec import MEASURE_COLUMNS
from panelmart.streaming import deliveries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_are_one_scan_without_shuffle(spark, small):
    for job in (analytics.income_fact, analytics.sector_fact):
        plan = _plan(job(spark, small))
        assert "Exchange" not in plan
        assert "FileScan parquet" in plan


def test_fact_scan_reads_only_needed_columns(spark, small):
    plan = _plan(analytics.income_fact(spark, small))
    read = plan[plan.index("ReadSchema") :]
    assert "emp_combined_ss40" not in read and "loaded_at" not in read


def test_state_filter_reaches_the_scan(spark, small):
    plan = _plan(analytics.state_series(spark, small))
    pushed = plan[plan.index("PushedFilters") :].split("\n")[0]
    assert "EqualTo(statefips,51)" in pushed


def test_state_dimension_is_broadcast(spark, small):
    plan = _plan(analytics.star_join(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(
    "job",
    [analytics.recovery_summary, analytics.timeline_context, analytics.rolling_7day_mean, analytics.late_file_report],
)
def test_no_python_in_relational_jobs(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_unknown_state_is_an_error(spark, small):
    with pytest.raises(ValueError):
        analytics.state_series(spark, small, "Atlantis")
    assert analytics.state_series(spark, small, " va ").count() == analytics.state_series(spark, small, 51).count()


@pytest.mark.parametrize(
    "job, measures",
    [
        (analytics.income_gap, {"emp_combined_inclow", "emp_combined_inchigh"}),
        (analytics.state_rank_by_date, {"emp_combined_inclow"}),
        (analytics.timeline_context, set()),
        (analytics.dashboard_extract, {"emp_combined_inclow", "emp_combined_incmiddle", "emp_combined_inchigh"}),
    ],
)
def test_current_panel_reads_the_table_once_and_only_needed_measures(spark, small, job, measures):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    scans = [line for line in _plan(job(spark, small)).split("\n") if "FileScan" in line and "state_daily" in line]
    assert len(scans) == 1
    read = scans[0][scans[0].index("ReadSchema") :]
    assert set(re.findall(r"emp_combined\w*", read)) == measures


def test_exact_percentiles_do_not_need_exchange_reuse(spark, small):
    want = {tuple(r) for r in analytics.earnings_percentiles(spark, small).collect()}
    spark.conf.set("spark.sql.exchange.reuse", False)
    try:
        assert {tuple(r) for r in analytics.earnings_percentiles(spark, small).collect()} == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _landed(spark, rows):
    """Made-up landed records: `rows` of them, every tenth landed twice."""
    ids = spark.range(rows).unionByName(spark.range(0, rows, 10))
    day = [F.lit(2021).alias("year"), F.lit(3).alias("month"), (F.col("id") % 28 + 1).cast("int").alias("day")]
    keys = [F.col("id").alias("row_id"), (F.col("id") % 7).alias("file_id"), F.col("id").cast("int").alias("line_no"), *day, F.lit(51).alias("statefips")]
    return ids.select(*keys, *[(F.col("id") % 5 / 10).cast("float").alias(m) for m in MEASURE_COLUMNS])


def _files(spark):
    times = [F.timestamp_seconds(F.col("id") * 86400).cast("timestamp_ntz").alias(c) for c in ("published_at", "received_at")]
    return spark.range(7).select(F.col("id").alias("file_id"), *times)


def test_revision_history_shuffles_candidates_once(spark):
    history = vintage.revision_history(vintage.vintage_candidates(_landed(spark, 500), _files(spark)))
    plan = _plan(history)
    assert plan.count("Exchange hashpartitioning(statefips") == 1
    assert "ExistingRDD" not in plan


def test_landed_copies_are_dropped_after_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vintage, "RECORDS_PER_TASK", 40)
    once = vintage.landing_dedup(_landed(spark, 500))
    plan = _plan(once)
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert once.rdd.getNumPartitions() == 14  # 550 rows, at most about 40 in each
    assert sorted(r.row_id for r in once.collect()) == list(range(500))


def test_only_faulty_records_are_deduplicated_for_the_quarantine(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(curated, "landing_dedup", lambda rows: seen.append(rows.count()) or vintage.landing_dedup(rows))
    landed = _landed(spark, 500).withColumn("emp_combined", F.when(F.col("row_id") == 20, 3.0).otherwise(F.col("emp_combined")).cast("float"))
    assert [(r.row_id, r.measure, r.reason) for r in curated.rejected_values(landed).collect()] == [(20, "emp_combined", "out_of_range")]
    assert seen == [2]


def test_landed_rows_are_merged_before_the_join_with_pending_ones(spark):
    landed = vintage.vintage_candidates(_landed(spark, 500), _files(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(pending.pending_impact(landed, landed.where("line_no > 400")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftSemi" not in plan


def test_deliveries_are_counted_in_many_tasks(spark):
    counts = deliveries.records_by_delivery(_landed(spark, 500))
    assert "Coalesce" not in _plan(counts)
    assert counts.rdd.getNumPartitions() == 1
    assert sum(r.records for r in counts.collect()) == 550


def test_publication_lag_drops_copies_after_the_shuffle(spark):
    plan = _plan(quality.publication_lag(_landed(spark, 500), _files(spark)))
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning(row_id") :].split("Range")[0]


def test_quality_report_drops_copies_after_the_shuffle(spark):
    plan = _plan(quality.panel_quality_report(_landed(spark, 500)))
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning(row_id") :]


def test_a_first_load_shuffles_records_once(spark, scratch, monkeypatch):
    _landed(spark, 500).write.parquet(f"{scratch}/state_daily.parquet")
    _files(spark).write.parquet(f"{scratch}/panel_files.parquet")
    plans, append = [], FileLedger.append
    monkeypatch.setattr(FileLedger, "append", lambda ledger, rows, *rest: plans.append(_plan(rows)) or append(ledger, rows, *rest))
    loaded = ingest.incremental_file_load(spark, scratch, f"{scratch}/national")
    assert sorted(r.row_id for r in loaded.collect()) == list(range(500))
    (plan,) = plans
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert "Aggregate" not in plan


def test_a_later_load_takes_only_new_files_and_drops_their_copies(spark, scratch):
    landed = _landed(spark, 500).withColumn("statefips", F.when(F.col("row_id") % 9 != 0, F.col("statefips")))
    landed.where("file_id < 5").write.parquet(f"{scratch}/state_daily.parquet")
    _files(spark).where("file_id < 6").write.parquet(f"{scratch}/panel_files.parquet")
    first = ingest.incremental_file_load(spark, scratch, f"{scratch}/national").count()
    landed.where("file_id >= 5").write.mode("append").parquet(f"{scratch}/state_daily.parquet")
    loaded = ingest.incremental_file_load(spark, scratch, f"{scratch}/national")
    assert first == landed.where("file_id < 5").select("row_id").distinct().count()
    assert sorted((r.row_id, r.file_id, r.stateFips) for r in loaded.collect()) == [(i, i % 7, 51 if i % 9 else None) for i in range(500)]


def test_a_later_load_shuffles_only_records_of_new_files(spark, scratch, monkeypatch):
    landed = _landed(spark, 5000)
    landed.where("file_id < 5").write.parquet(f"{scratch}/state_daily.parquet")
    _files(spark).write.parquet(f"{scratch}/panel_files.parquet")
    ingest.incremental_file_load(spark, scratch, f"{scratch}/national")
    landed.where("file_id >= 5").write.mode("append").parquet(f"{scratch}/state_daily.parquet")
    plans, append = [], FileLedger.append
    monkeypatch.setattr(FileLedger, "append", lambda ledger, rows, *rest: plans.append(_plan(rows)) or append(ledger, rows, *rest))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 6000)  # more than two file ids, less than the landed table
    try:
        loaded = ingest.incremental_file_load(spark, scratch, f"{scratch}/national")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert loaded.count() == 5000
    assert "Exchange hashpartitioning(file_id" not in plans[0]
