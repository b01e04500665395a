"""Analysis jobs over the landed tables in a data folder.

Each function takes (spark, data_dir) and returns a lazy DataFrame. Most start
from the current panel: the newest vintage per (state, date), merged from all
landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions import fraction_to_percent
from panelmart.operators import backtest, correlation, crossstate, curated, drivers, earnings, events, joins, model, modeling, quality, series, vintage
from panelmart.sources import read_earnings, read_panel_files, read_state_daily, read_state_events
from panelmart.operators.quantiles import rank_bounded_percentiles
from panelmart.sources.states import resolve_state, state_dimension
from panelmart.spec import INCOME_BANDS, INCOME_MEASURES, MEASURE_COLUMNS, SECTOR_MEASURES

INCOME = list(INCOME_MEASURES)
SECTOR = list(SECTOR_MEASURES)


# -- the landed panel and the star model ---------------------------------------------------


def income_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """National fact over every landed row."""
    return model.income_fact(read_state_daily(spark, data_dir))


def sector_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector fact over every landed row."""
    return model.sector_fact(read_state_daily(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observation dates of the National fact with their quarter."""
    return model.date_dimension(income_fact(spark, data_dir))


def state_dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed State dimension (independent of the data folder's content)."""
    return state_dimension(spark)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every National row with state name, postal code and quarter."""
    return joins.star_join(income_fact(spark, data_dir), state_dimension(spark), INCOME)


def sector_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Sector row with state name, postal code and quarter (key published as stateFips)."""
    sector = sector_fact(spark, data_dir)
    keyed = sector.select(F.col("statefips").alias("stateFips"), *[c for c in sector.columns if c != "statefips"])
    return joins.star_join(keyed, state_dimension(spark), SECTOR)


def landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed record id."""
    return vintage.landing_dedup(read_state_daily(spark, data_dir))


# -- vintages and the current panel -----------------------------------------------------------


def vintage_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with a state and a real date, tagged with their file's publication and arrival times."""
    return vintage.vintage_candidates(read_state_daily(spark, data_dir), read_panel_files(spark, data_dir))


def latest_vintage_panel(spark: SparkSession, data_dir: str, measures=MEASURE_COLUMNS) -> DataFrame:
    """Newest vintage per (statefips, date) with its file and publication time; only `measures` are read."""
    return vintage.latest_vintage(vintage_candidates(spark, data_dir), measures)


def current_national(spark: SparkSession, data_dir: str, names=tuple(INCOME_MEASURES)) -> DataFrame:
    """The National fact of the current panel: newest values per state and date, as percentages; only those in `names` are read."""
    return vintage.current_national(latest_vintage_panel(spark, data_dir, [INCOME_MEASURES[n] for n in names]), names)


def current_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Sector fact of the current panel: newest industry values per state and date, as percentages."""
    return vintage.current_sector(latest_vintage_panel(spark, data_dir, list(SECTOR_MEASURES.values())))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of the published values per state and date, one version per change."""
    return vintage.revision_history(vintage_candidates(spark, data_dir))


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and date: how many files restated the overall value and how far it moved."""
    return vintage.revision_stats(vintage_candidates(spark, data_dir))


def income_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current income bands as one row per state, date and band."""
    return series.income_series_long(current_national(spark, data_dir, INCOME_BANDS))


def sector_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current industries as one row per state, date and industry."""
    return series.sector_series_long(current_sector(spark, data_dir))


# -- the flagship and the dashboard --------------------------------------------------------------


def state_series(spark: SparkSession, data_dir: str, state="Virginia") -> DataFrame:
    """One state's current income series with name, code and quarter."""
    return joins.state_series(current_national(spark, data_dir), state_dimension(spark), INCOME, state)


def timeline_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current observation with the latest state or national event on or before its date."""
    ev = joins.normalized_events(read_state_events(spark, data_dir))
    return joins.timeline_context(current_national(spark, data_dir, ()), ev)


def dashboard_extract(spark: SparkSession, data_dir: str, state="Virginia") -> DataFrame:
    """One state's income bands as long series with name, quarter and the latest event."""
    fips = resolve_state(state)
    national = current_national(spark, data_dir, INCOME_BANDS).where(F.col("stateFips") == F.lit(fips))
    ev = joins.normalized_events(read_state_events(spark, data_dir))
    # the event is attached to the wide row, so that the panel is read once
    long = joins.latest_event_asof(national, ev).unpivot(["stateFips", "date", "event"], list(INCOME_BANDS), "series", "pct")
    dim = F.broadcast(state_dimension(spark).select("stateFips", "state"))
    return (
        long.join(dim, "stateFips", "left").select("stateFips", "state", "date", F.quarter("date").alias("quarter"), "series", "pct", "event")
    )


# -- recovery ----------------------------------------------------------------------------------------


def recovery_summary(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Per state and income band: trough, latest level and whether it is back at baseline."""
    return series.recovery_summary(income_series_long(spark, data_dir), threshold)


def sector_recovery_summary(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Per state and industry: trough, latest level and whether it is back at baseline."""
    return series.recovery_summary(sector_series_long(spark, data_dir), threshold)


def recovery_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and income band: the first day after the trough back at or above baseline."""
    long = income_series_long(spark, data_dir)
    return series.recovery_date(long, series.recovery_summary(long))


def trend_slope(spark: SparkSession, data_dir: str, window_days: int = 180) -> DataFrame:
    """Per state and income band: the recovery trend after the trough, in points per 30 days."""
    long = income_series_long(spark, data_dir)
    return series.trend_slope(long, series.recovery_summary(long), window_days)


def first_below_threshold(spark: SparkSession, data_dir: str, threshold: float = -10.0) -> DataFrame:
    """Per state and income band: the first day below a threshold and the value then."""
    return series.first_below_threshold(income_series_long(spark, data_dir), threshold)


def top_hardest_hit_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per income band: the states with the deepest troughs."""
    return crossstate.top_by_trough(recovery_summary(spark, data_dir), k)


def income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """High minus low income change per state and day, in percentage points."""
    return crossstate.income_gap(current_national(spark, data_dir, ("lowIncome", "highIncome")))


def band_spread_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and quarter: mean and largest gap between high and low income."""
    return crossstate.band_spread_by_quarter(income_gap(spark, data_dir))


def state_band_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: states ranked by how far low-income recovery trails that of high incomes."""
    return crossstate.band_gap_ranking(band_spread_by_quarter(spark, data_dir), state_dimension(spark))


# -- per-series calculations ---------------------------------------------------------------------------


def rolling_7day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean of each income band per state."""
    return series.rolling_mean(income_series_long(spark, data_dir), 7)


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each income band against the same state's value seven days earlier."""
    return series.lagged_change(income_series_long(spark, data_dir), 7)


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, band and day: the distance below the highest level so far."""
    return series.drawdown(income_series_long(spark, data_dir))


def longest_decline_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and band: the longest run of consecutive daily declines."""
    return series.longest_decline_run(income_series_long(spark, data_dir))


def days_below_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, band and year: observed days and days below baseline."""
    return series.days_below_baseline(income_series_long(spark, data_dir))


def anomaly_zscore(spark: SparkSession, data_dir: str, z_limit: float = 4.0) -> DataFrame:
    """Day-over-day moves that are extreme for their state and band."""
    return series.anomaly_zscore(income_series_long(spark, data_dir), z_limit)


def calendar_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free daily calendar per state, measures carried forward."""
    return series.calendar_fill_forward(current_national(spark, data_dir), INCOME)


def linear_interpolation_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days of each state's income bands filled by straight lines."""
    return series.linear_interpolation_fill(income_series_long(spark, data_dir))


def month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and month: the last observed day's income measures."""
    return series.month_end_values(current_national(spark, data_dir), INCOME)


# -- across states and periods -------------------------------------------------------------------------


def quarterly_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, quarter and band: days, mean, lowest and highest level."""
    return crossstate.quarterly_summary(income_series_long(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall change rolled up by year, quarter and state with subtotals and a grand total."""
    return crossstate.period_rollup(current_national(spark, data_dir, ("combinedEmployment",)))


def cross_state_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and band: count, mean, spread, lowest and highest across states."""
    return crossstate.cross_state_daily_stats(income_series_long(spark, data_dir))


def state_vs_national_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's daily band value against the mean of all states that day."""
    return crossstate.state_vs_all_states(income_series_long(spark, data_dir))


def state_rank_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked per day by low-income change, best first."""
    return crossstate.state_rank_by_date(current_national(spark, data_dir, ("lowIncome",)))


def quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean low-income change per state and year, one column per quarter."""
    return crossstate.quarter_pivot(current_national(spark, data_dir, ("lowIncome",)))


def sector_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both facts are projections of the same current-panel row: no join is needed.
    """Per state: correlation of low-income with leisure and hospitality employment."""
    latest = latest_vintage_panel(spark, data_dir, ("emp_combined_inclow", "emp_combined_ss70"))
    both = latest.select(
        F.col("statefips").alias("stateFips"),
        "date",
        fraction_to_percent("emp_combined_inclow").alias("lowIncome"),
        fraction_to_percent("emp_combined_ss70").alias("LeisureandHospitality"),
    )
    return crossstate.sector_income_correlation(both)


def band_recovery_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and income band: how many states are back at or above baseline."""
    return crossstate.recovery_breadth(income_series_long(spark, data_dir))


def state_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of states: correlation of overall employment over common days."""
    return correlation.state_pair_correlation(current_national(spark, data_dir, ("combinedEmployment",)))


def approx_band_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each income band per quarter across states and days."""
    pts = series.valid_points(income_series_long(spark, data_dir)).select(
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), "series", "pct"
    )
    return rank_bounded_percentiles(pts, ["year", "quarter", "series"], "pct", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)


def approx_distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observation days per (file_id, statefips).

    A group has at most a few hundred days, so that an exact count needs less memory than a sketch.
    """
    rows = read_state_daily(spark, data_dir).select("file_id", "statefips", model.panel_date().alias("date"))
    rows = rows.where(F.col("statefips").isNotNull() & F.col("date").isNotNull())
    return rows.distinct().groupBy("file_id", "statefips").agg(F.count("*").alias("approx_days"))


# -- events ----------------------------------------------------------------------------------------------


def event_label_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event timeline with normalized labels and repeated entries collapsed."""
    return events.event_label_normalize(read_state_events(spark, data_dir))


def event_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state event: overall employment two weeks before and after, and the change."""
    ev = event_label_normalize(spark, data_dir)
    return events.event_window_change(ev, current_national(spark, data_dir, ("combinedEmployment",)))


def event_matched_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state event: the movement around it, set against states that had moved alike before it."""
    panel = curated.curated_panel(vintage_candidates(spark, data_dir)).select("stateFips", "date", F.col("combinedEmployment").alias("level"))
    return events.event_matched_effect(event_label_normalize(spark, data_dir), panel)


def event_type_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of event: how many, the mean change around them and the share of declines."""
    return events.event_type_effect(event_window_change(spark, data_dir))


# -- earnings ---------------------------------------------------------------------------------------------


def income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each earnings record labelled low, middle or high income."""
    return earnings.band_records(read_earnings(spark, data_dir))


def earnings_latest_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current earnings record per worker and year, the latest reported."""
    return earnings.latest_correction(read_earnings(spark, data_dir))


def income_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: workers, mean pay and share in each income band."""
    return earnings.income_band_counts(earnings_latest_correction(spark, data_dir))


def industry_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and year: share of workers in each income band."""
    return earnings.industry_band_mix(earnings_latest_correction(spark, data_dir))


def earnings_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of annual pay per state and year."""
    return earnings.earnings_percentiles(earnings_latest_correction(spark, data_dir))


def earnings_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th pay percentiles per state and year."""
    return earnings.earnings_percentiles_approx(earnings_latest_correction(spark, data_dir))


def income_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: how many workers of each income band are in each band a year later, or gone."""
    return earnings.band_transitions(earnings_latest_correction(spark, data_dir))


def workforce_weighted_index(spark: SparkSession, data_dir: str, pay_year: int = 2019) -> DataFrame:
    """A daily national series per income band in which each state counts by its workers of `pay_year`."""
    counts = income_band_counts(spark, data_dir).where(F.col("pay_year") == pay_year)
    return crossstate.weighted_index(income_series_long(spark, data_dir), counts)


# -- file and record checks -------------------------------------------------------------------------------


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: announced rows against distinct records landed."""
    return quality.file_reconciliation(read_state_daily(spark, data_dir), read_panel_files(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once under one name, first delivery and repeats."""
    return quality.redelivered_files(read_panel_files(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived long after publication or after a newer overlapping vintage."""
    return quality.late_file_report(read_panel_files(spark, data_dir))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: bad dates, bad states, missing, NaN and out-of-range measures."""
    return quality.panel_quality_report(read_state_daily(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: observation date range and days from the last observation to publication."""
    return quality.publication_lag(read_state_daily(spark, data_dir), read_panel_files(spark, data_dir))


def unknown_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes outside the State dimension, with record counts and date range."""
    return quality.unknown_state_rows(read_state_daily(spark, data_dir))


def sector_income_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each income band moves with each industry, beyond what sets states or dates apart."""
    return drivers.industry_drivers(curated.curated_panel(vintage_candidates(spark, data_dir)))


# -- recovery models ---------------------------------------------------------------------------------------


def changepoint_detection(spark: SparkSession, data_dir: str, window_days: int = 28, min_score: float = 6.0) -> DataFrame:
    """Days where a state's income-band or industry series shifts to a new level or trend."""
    both = income_series_long(spark, data_dir).unionByName(sector_series_long(spark, data_dir))
    return modeling.change_points(both, window_days, min_score)


def recovery_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decay-to-level curve per state and income band after its trough (plausible values only)."""
    long = modeling.plausible_points(income_series_long(spark, data_dir))
    return modeling.recovery_curve_fit(long, series.recovery_summary(long))


def recovery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed or projected date each state's income band regains its baseline (plausible values only)."""
    long = modeling.plausible_points(income_series_long(spark, data_dir))
    summary = series.recovery_summary(long)
    fits = modeling.recovery_curve_fit(long, summary)
    return modeling.recovery_forecast(fits, summary, modeling.lasting_recovery(long, summary))


def recovery_forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Forecasts of each income band from what was known at each month's end, with what happened `horizon` days later."""
    return backtest.forecast_backtest(vintage_candidates(spark, data_dir), horizon)


def state_trajectory_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """States grouped by how alike their monthly income-band paths are."""
    long = income_series_long(spark, data_dir).where(crossstate.in_state_dimension())
    return modeling.trajectory_clusters(long, k)
