"""Every job with reference SQL returns the same rows as DuckDB, on the small and the odd tables."""

import pytest

from panelmart.plans import analytics, checked, curated, ingest, publish, reference_sql, withdrawal
from panelmart.streaming import deliveries
from panelmart.streaming import panel as streams
from tests.compare import assert_same_rows, duck

JOBS = {
    "INCOME_FACT": analytics.income_fact,
    "SECTOR_FACT": analytics.sector_fact,
    "DATE_DIMENSION": analytics.date_dimension,
    "STATE_DIMENSION": analytics.state_dimension_table,
    "STAR_JOIN": analytics.star_join,
    "SECTOR_STAR_JOIN": analytics.sector_star_join,
    "BAND_RECOVERY_BREADTH": analytics.band_recovery_breadth,
    "PUBLICATION_LAG": analytics.publication_lag,
    "STATE_SERIES": analytics.state_series,
    "LANDING_DEDUP": analytics.landing_dedup,
    "LATEST_VINTAGE_PANEL": analytics.latest_vintage_panel,
    "CURRENT_NATIONAL": analytics.current_national,
    "CURRENT_SECTOR": analytics.current_sector,
    "REVISION_HISTORY": checked.revision_history,
    "REVISION_STATS": analytics.revision_stats,
    "INCOME_SERIES_LONG": analytics.income_series_long,
    "SECTOR_SERIES_LONG": analytics.sector_series_long,
    "RECOVERY_SUMMARY": analytics.recovery_summary,
    "SECTOR_RECOVERY_SUMMARY": analytics.sector_recovery_summary,
    "RECOVERY_DATE": analytics.recovery_date,
    "TREND_SLOPE": analytics.trend_slope,
    "FIRST_BELOW_THRESHOLD": analytics.first_below_threshold,
    "TOP_HARDEST_HIT_STATES": analytics.top_hardest_hit_states,
    "INCOME_GAP": analytics.income_gap,
    "BAND_SPREAD_BY_QUARTER": analytics.band_spread_by_quarter,
    "TIMELINE_CONTEXT": analytics.timeline_context,
    "DASHBOARD_EXTRACT": analytics.dashboard_extract,
    "ROLLING_7DAY_MEAN": analytics.rolling_7day_mean,
    "WEEK_OVER_WEEK_CHANGE": analytics.week_over_week_change,
    "DRAWDOWN_SERIES": analytics.drawdown_series,
    "LONGEST_DECLINE_RUN": analytics.longest_decline_run,
    "DAYS_BELOW_BASELINE": analytics.days_below_baseline,
    "ANOMALY_ZSCORE": analytics.anomaly_zscore,
    "CALENDAR_FILL_FORWARD": analytics.calendar_fill_forward,
    "LINEAR_INTERPOLATION_FILL": analytics.linear_interpolation_fill,
    "MONTH_END_VALUES": analytics.month_end_values,
    "QUARTERLY_STATE_SUMMARY": analytics.quarterly_state_summary,
    "PERIOD_ROLLUP": analytics.period_rollup,
    "CROSS_STATE_DAILY_STATS": analytics.cross_state_daily_stats,
    "STATE_VS_NATIONAL_GAP": analytics.state_vs_national_gap,
    "STATE_RANK_BY_DATE": analytics.state_rank_by_date,
    "QUARTER_PIVOT": analytics.quarter_pivot,
    "SECTOR_INCOME_CORRELATION": analytics.sector_income_correlation,
    "STATE_PAIR_CORRELATION": analytics.state_pair_correlation,
    "EVENT_LABEL_NORMALIZE": checked.event_label_normalize,
    "EVENT_WINDOW_CHANGE": analytics.event_window_change,
    "EVENT_TYPE_EFFECT": analytics.event_type_effect,
    "INCOME_BAND": analytics.income_band,
    "EARNINGS_LATEST_CORRECTION": analytics.earnings_latest_correction,
    "INCOME_BAND_COUNTS": analytics.income_band_counts,
    "INDUSTRY_BAND_MIX": analytics.industry_band_mix,
    "EARNINGS_PERCENTILES": analytics.earnings_percentiles,
    "CSV_SCAN_PERMISSIVE": checked.csv_scan_permissive,
    "CSV_SCAN_STRICT": checked.csv_scan_strict,
    "HEADER_VALIDATION": checked.header_validation,
    "TEXT_FILE_INGEST": ingest.text_file_ingest,
    "FILE_RECONCILIATION": analytics.file_reconciliation,
    "REDELIVERED_FILES": analytics.redelivered_files,
    "LATE_FILE_REPORT": analytics.late_file_report,
    "PANEL_QUALITY_REPORT": analytics.panel_quality_report,
    "UNKNOWN_STATE_ROWS": analytics.unknown_state_rows,
    "RANGE_VIOLATION_QUARANTINE": checked.range_violation_quarantine,
    "INCREMENTAL_FILE_LOAD": ingest.incremental_file_load,
    "STAR_SCHEMA_LOAD": publish.star_schema_load,
    "CREATE_ONLY_WRITE": publish.create_only_write,
    "PARTITIONED_FACT_WRITE": publish.partitioned_fact_write,
    "CURATED_PANEL_PUBLISH": curated.curated_panel_publish,
    "PENDING_DELIVERY_IMPACT": ingest.pending_delivery_impact,
    "WORKFORCE_WEIGHTED_INDEX": analytics.workforce_weighted_index,
    "INCOME_BAND_TRANSITIONS": analytics.income_band_transitions,
    "STATE_BAND_GAP_RANKING": analytics.state_band_gap_ranking,
    "EVENT_MATCHED_EFFECT": analytics.event_matched_effect,
    "STREAM_PANEL_INGEST": streams.stream_panel_ingest,
    "DELIVERY_WITHDRAWAL": withdrawal.delivery_withdrawal,
    "STREAM_COMPLETE_DELIVERIES": deliveries.stream_complete_deliveries,
    "STREAM_QUARANTINE": streams.stream_quarantine,
    "STREAM_THRESHOLD_ALERTS": streams.stream_threshold_alerts,
    "STREAM_FILE_PROGRESS": streams.stream_file_progress,
}

# Jobs whose result equals another job's reference SQL.
SAME_AS = {
    "panel_upsert_merge": (ingest.panel_upsert_merge, "LATEST_VINTAGE_PANEL"),
    "stream_latest_value": (streams.stream_latest_value, "LATEST_VINTAGE_PANEL"),
    "stream_dedup_rows": (streams.stream_dedup_rows, "LANDING_DEDUP"),
    "staged_bulk_load": (publish.staged_bulk_load, "STAR_SCHEMA_LOAD"),
}


def test_every_reference_has_a_job():
    names = {n[: -len("_SQL")] for n in dir(reference_sql) if n.endswith("_SQL")}
    assert names == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_tables(spark, small, name):
    assert_same_rows(JOBS[name](spark, small), duck(small, getattr(reference_sql, f"{name}_SQL")))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), duck(odd, getattr(reference_sql, f"{name}_SQL")))


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_equivalent_jobs(spark, odd, name):
    job, ref = SAME_AS[name]
    assert_same_rows(job(spark, odd), duck(odd, getattr(reference_sql, f"{ref}_SQL")))
