"""The job catalog: every job by name, as run from the command line."""

from __future__ import annotations

from panelmart.plans import analytics, checked, curated, dashboard, ingest, publish, summaries, versions, withdrawal
from panelmart.streaming import deliveries
from panelmart.streaming import panel as streams

JOBS = {
    "income_fact": analytics.income_fact,
    "sector_fact": analytics.sector_fact,
    "date_dimension": analytics.date_dimension,
    "state_dimension": analytics.state_dimension_table,
    "star_join": analytics.star_join,
    "sector_star_join": analytics.sector_star_join,
    "state_series": analytics.state_series,
    "landing_dedup": analytics.landing_dedup,
    "latest_vintage_panel": analytics.latest_vintage_panel,
    "current_national": analytics.current_national,
    "current_sector": analytics.current_sector,
    "curated_panel_publish": curated.curated_panel_publish,
    "revision_history": checked.revision_history,
    "revision_stats": analytics.revision_stats,
    "income_series_long": analytics.income_series_long,
    "sector_series_long": analytics.sector_series_long,
    "recovery_summary": analytics.recovery_summary,
    "sector_recovery_summary": analytics.sector_recovery_summary,
    "recovery_date": analytics.recovery_date,
    "trend_slope": analytics.trend_slope,
    "first_below_threshold": analytics.first_below_threshold,
    "top_hardest_hit_states": analytics.top_hardest_hit_states,
    "income_gap": analytics.income_gap,
    "band_spread_by_quarter": analytics.band_spread_by_quarter,
    "state_band_gap_ranking": analytics.state_band_gap_ranking,
    "timeline_context": analytics.timeline_context,
    "dashboard_extract": analytics.dashboard_extract,
    "dashboard_refresh": dashboard.dashboard_refresh,
    "rolling_7day_mean": analytics.rolling_7day_mean,
    "week_over_week_change": analytics.week_over_week_change,
    "drawdown_series": analytics.drawdown_series,
    "longest_decline_run": analytics.longest_decline_run,
    "days_below_baseline": analytics.days_below_baseline,
    "anomaly_zscore": analytics.anomaly_zscore,
    "calendar_fill_forward": analytics.calendar_fill_forward,
    "linear_interpolation_fill": analytics.linear_interpolation_fill,
    "month_end_values": analytics.month_end_values,
    "changepoint_detection": analytics.changepoint_detection,
    "recovery_curve_fit": analytics.recovery_curve_fit,
    "recovery_forecast": analytics.recovery_forecast,
    "recovery_forecast_backtest": analytics.recovery_forecast_backtest,
    "state_trajectory_clusters": analytics.state_trajectory_clusters,
    "quarterly_state_summary": analytics.quarterly_state_summary,
    "period_rollup": analytics.period_rollup,
    "cross_state_daily_stats": analytics.cross_state_daily_stats,
    "workforce_weighted_index": analytics.workforce_weighted_index,
    "state_vs_national_gap": analytics.state_vs_national_gap,
    "state_rank_by_date": analytics.state_rank_by_date,
    "quarter_pivot": analytics.quarter_pivot,
    "sector_income_correlation": analytics.sector_income_correlation,
    "sector_income_drivers": analytics.sector_income_drivers,
    "state_pair_correlation": analytics.state_pair_correlation,
    "band_recovery_breadth": analytics.band_recovery_breadth,
    "approx_band_quantiles": analytics.approx_band_quantiles,
    "approx_distinct_days": analytics.approx_distinct_days,
    "event_label_normalize": checked.event_label_normalize,
    "event_window_change": analytics.event_window_change,
    "event_matched_effect": analytics.event_matched_effect,
    "event_type_effect": analytics.event_type_effect,
    "income_band": analytics.income_band,
    "earnings_latest_correction": analytics.earnings_latest_correction,
    "income_band_counts": analytics.income_band_counts,
    "income_band_transitions": analytics.income_band_transitions,
    "industry_band_mix": analytics.industry_band_mix,
    "earnings_percentiles": analytics.earnings_percentiles,
    "earnings_percentiles_approx": analytics.earnings_percentiles_approx,
    "csv_scan_permissive": checked.csv_scan_permissive,
    "csv_scan_strict": checked.csv_scan_strict,
    "header_validation": checked.header_validation,
    "text_file_ingest": ingest.text_file_ingest,
    "pending_delivery_impact": ingest.pending_delivery_impact,
    "file_reconciliation": analytics.file_reconciliation,
    "delivery_quantile_store": summaries.delivery_quantile_store,
    "redelivered_files": analytics.redelivered_files,
    "late_file_report": analytics.late_file_report,
    "panel_quality_report": analytics.panel_quality_report,
    "unknown_state_rows": analytics.unknown_state_rows,
    "publication_lag": analytics.publication_lag,
    "range_violation_quarantine": checked.range_violation_quarantine,
    "incremental_file_load": ingest.incremental_file_load,
    "delivery_withdrawal": withdrawal.delivery_withdrawal,
    "panel_upsert_merge": ingest.panel_upsert_merge,
    "star_schema_load": publish.star_schema_load,
    "star_version_publish": versions.star_version_publish,
    "staged_bulk_load": publish.staged_bulk_load,
    "create_only_write": publish.create_only_write,
    "partitioned_fact_write": publish.partitioned_fact_write,
    "stream_panel_ingest": streams.stream_panel_ingest,
    "stream_complete_deliveries": deliveries.stream_complete_deliveries,
    "stream_dedup_rows": streams.stream_dedup_rows,
    "stream_quarantine": streams.stream_quarantine,
    "stream_threshold_alerts": streams.stream_threshold_alerts,
    "stream_file_progress": streams.stream_file_progress,
    "stream_windowed_arrivals": streams.stream_windowed_arrivals,
    "stream_latest_value": streams.stream_latest_value,
}
