"""Reference SQL for the jobs, written for DuckDB over the landed tables as views by name.

Each constant states in plain SQL what one job returns, so tests can compare the
Spark plan with an independent engine. They are test oracles, not the
implementation: the jobs themselves are DataFrame plans.
"""

from __future__ import annotations

from panelmart.sources.states import STATES

_STATE_VALUES = ",\n    ".join(f"('{n}', '{c}', {f})" for n, c, f in STATES)
_STATE_CODES = ", ".join(str(f) for _, _, f in STATES)

_MEASURES = (
    "emp_combined, emp_combined_inclow, emp_combined_incmiddle, emp_combined_inchigh, "
    "emp_combined_ss40, emp_combined_ss60, emp_combined_ss65, emp_combined_ss70"
)

# The State dimension as a relation.
STATES_CTE = f"""states(state, stateCode, stateFips) AS (VALUES
    {_STATE_VALUES}
)"""

# Landed rows with their observation date (NULL unless a real Gregorian date).
DATED_CTE = "sd AS (SELECT *, TRY(make_date(year, month, day)) AS obs_date FROM state_daily)"

# Vintage candidates and the newest vintage per (statefips, date).
LATEST_CTES = f"""{DATED_CTE},
cand AS (
  SELECT s.file_id, s.line_no, s.statefips, s.obs_date AS date, {_MEASURES}, f.published_at, f.received_at
  FROM sd s LEFT JOIN panel_files f USING (file_id)
  WHERE s.statefips IS NOT NULL AND s.obs_date IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY statefips, date
    ORDER BY published_at DESC NULLS LAST, received_at DESC NULLS LAST, file_id DESC, line_no DESC) AS rn
  FROM cand
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
cn AS (
  SELECT statefips AS stateFips, date,
    emp_combined * CAST(100 AS FLOAT) AS combinedEmployment,
    emp_combined_inclow * CAST(100 AS FLOAT) AS lowIncome,
    emp_combined_incmiddle * CAST(100 AS FLOAT) AS middleIncome,
    emp_combined_inchigh * CAST(100 AS FLOAT) AS highIncome
  FROM latest
),
cs AS (
  SELECT statefips AS stateFips, date,
    emp_combined_ss40 * CAST(100 AS FLOAT) AS TradeTransportationUtilities,
    emp_combined_ss60 * CAST(100 AS FLOAT) AS ProfessionalandBusinessServices,
    emp_combined_ss65 * CAST(100 AS FLOAT) AS EducationandHealthServices,
    emp_combined_ss70 * CAST(100 AS FLOAT) AS LeisureandHospitality
  FROM latest
),
isl AS (
  SELECT stateFips, date, 'lowIncome' AS series, lowIncome AS pct FROM cn
  UNION ALL SELECT stateFips, date, 'middleIncome', middleIncome FROM cn
  UNION ALL SELECT stateFips, date, 'highIncome', highIncome FROM cn
),
ssl AS (
  SELECT stateFips, date, 'TradeTransportationUtilities' AS series, TradeTransportationUtilities AS pct FROM cs
  UNION ALL SELECT stateFips, date, 'ProfessionalandBusinessServices', ProfessionalandBusinessServices FROM cs
  UNION ALL SELECT stateFips, date, 'EducationandHealthServices', EducationandHealthServices FROM cs
  UNION ALL SELECT stateFips, date, 'LeisureandHospitality', LeisureandHospitality FROM cs
),
vp AS (SELECT * FROM isl WHERE pct IS NOT NULL AND NOT isnan(pct))"""

NATIONAL_CTE = f"""{DATED_CTE},
national AS (
  SELECT statefips AS stateFips, obs_date AS date,
    emp_combined * CAST(100 AS FLOAT) AS combinedEmployment,
    emp_combined_inclow * CAST(100 AS FLOAT) AS lowIncome,
    emp_combined_incmiddle * CAST(100 AS FLOAT) AS middleIncome,
    emp_combined_inchigh * CAST(100 AS FLOAT) AS highIncome
  FROM sd
)"""

INCOME_FACT_SQL = f"WITH {NATIONAL_CTE} SELECT * FROM national"

SECTOR_FACT_SQL = f"""WITH {DATED_CTE}
SELECT statefips, obs_date AS date,
  emp_combined_ss40 * CAST(100 AS FLOAT) AS TradeTransportationUtilities,
  emp_combined_ss60 * CAST(100 AS FLOAT) AS ProfessionalandBusinessServices,
  emp_combined_ss65 * CAST(100 AS FLOAT) AS EducationandHealthServices,
  emp_combined_ss70 * CAST(100 AS FLOAT) AS LeisureandHospitality
FROM sd"""

DATE_DIMENSION_SQL = f"""WITH {DATED_CTE}
SELECT DISTINCT obs_date AS date, CAST(quarter(obs_date) AS INTEGER) AS quarter FROM sd"""

STATE_DIMENSION_SQL = f"WITH {STATES_CTE} SELECT state, stateCode, CAST(stateFips AS INTEGER) AS stateFips FROM states"

STAR_JOIN_SQL = f"""WITH {STATES_CTE}, {NATIONAL_CTE}
SELECT n.stateFips, s.state, s.stateCode, n.date, CAST(quarter(n.date) AS INTEGER) AS quarter,
  n.combinedEmployment, n.lowIncome, n.middleIncome, n.highIncome
FROM national n LEFT JOIN states s ON n.stateFips = s.stateFips"""

STATE_SERIES_SQL = f"""WITH {STATES_CTE}, {LATEST_CTES}
SELECT n.stateFips, s.state, s.stateCode, n.date, CAST(quarter(n.date) AS INTEGER) AS quarter,
  n.combinedEmployment, n.lowIncome, n.middleIncome, n.highIncome
FROM cn n JOIN states s ON n.stateFips = s.stateFips
WHERE n.stateFips = 51"""

LANDING_DEDUP_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id) AS rn FROM state_daily) WHERE rn = 1"""

LATEST_VINTAGE_PANEL_SQL = f"""WITH {LATEST_CTES}
SELECT statefips, date, {_MEASURES}, file_id, published_at FROM latest"""

CURRENT_NATIONAL_SQL = f"WITH {LATEST_CTES} SELECT * FROM cn"

CURRENT_SECTOR_SQL = f"WITH {LATEST_CTES} SELECT * FROM cs"

INCOME_SERIES_LONG_SQL = f"WITH {LATEST_CTES} SELECT * FROM isl"

SECTOR_SERIES_LONG_SQL = f"WITH {LATEST_CTES} SELECT * FROM ssl"

REVISION_HISTORY_SQL = f"""WITH {LATEST_CTES},
ordered AS (
  SELECT *, row_number() OVER w AS pos,
    lag(emp_combined) OVER w AS p1, lag(emp_combined_inclow) OVER w AS p2,
    lag(emp_combined_incmiddle) OVER w AS p3, lag(emp_combined_inchigh) OVER w AS p4,
    lag(emp_combined_ss40) OVER w AS p5, lag(emp_combined_ss60) OVER w AS p6,
    lag(emp_combined_ss65) OVER w AS p7, lag(emp_combined_ss70) OVER w AS p8
  FROM cand
  WINDOW w AS (PARTITION BY statefips, date ORDER BY published_at NULLS FIRST, received_at NULLS FIRST, file_id, line_no)
),
starts AS (
  SELECT * FROM ordered WHERE pos = 1
    OR emp_combined IS DISTINCT FROM p1 OR emp_combined_inclow IS DISTINCT FROM p2
    OR emp_combined_incmiddle IS DISTINCT FROM p3 OR emp_combined_inchigh IS DISTINCT FROM p4
    OR emp_combined_ss40 IS DISTINCT FROM p5 OR emp_combined_ss60 IS DISTINCT FROM p6
    OR emp_combined_ss65 IS DISTINCT FROM p7 OR emp_combined_ss70 IS DISTINCT FROM p8
)
SELECT statefips, date, file_id, published_at AS valid_from,
  lead(published_at) OVER v AS valid_to, lead(1) OVER v IS NULL AS is_current, {_MEASURES}
FROM starts
WINDOW v AS (PARTITION BY statefips, date ORDER BY published_at NULLS FIRST, received_at NULLS FIRST, file_id, line_no)"""

REVISION_STATS_SQL = f"""WITH {LATEST_CTES},
o AS (
  SELECT *,
    first_value(emp_combined) OVER (PARTITION BY statefips, date ORDER BY published_at NULLS FIRST,
      received_at NULLS FIRST, file_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fv,
    last_value(emp_combined) OVER (PARTITION BY statefips, date ORDER BY published_at NULLS FIRST,
      received_at NULLS FIRST, file_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lv
  FROM cand
)
SELECT statefips, date, count(DISTINCT file_id) AS vintages, any_value(fv) AS first_value,
  any_value(lv) AS latest_value, CAST(any_value(lv) AS DOUBLE) - CAST(any_value(fv) AS DOUBLE) AS revision
FROM o GROUP BY statefips, date"""


def _recovery(series_cte: str) -> str:
    return f"""WITH {LATEST_CTES},
pts AS (SELECT * FROM {series_cte} WHERE pct IS NOT NULL AND NOT isnan(pct))
SELECT stateFips, series,
  arg_min(date, (pct, date)) AS trough_date, min(pct) AS trough_pct,
  max(date) AS latest_date, arg_max(pct, date) AS latest_pct, arg_max(pct, date) >= 0 AS recovered
FROM pts GROUP BY stateFips, series"""


RECOVERY_SUMMARY_SQL = _recovery("isl")
SECTOR_RECOVERY_SUMMARY_SQL = _recovery("ssl")

_SUMMARY_CTE = """summary AS (
  SELECT stateFips, series, arg_min(date, (pct, date)) AS trough_date, min(pct) AS trough_pct
  FROM vp GROUP BY stateFips, series
)"""

RECOVERY_DATE_SQL = f"""WITH {LATEST_CTES}, {_SUMMARY_CTE}
SELECT s.stateFips, s.series, s.trough_date, min(v.date) AS recovered_on,
  CAST(date_diff('day', s.trough_date, min(v.date)) AS INTEGER) AS days_to_recover
FROM summary s LEFT JOIN vp v ON v.stateFips = s.stateFips AND v.series = s.series
  AND v.date > s.trough_date AND v.pct >= 0
GROUP BY s.stateFips, s.series, s.trough_date"""

TREND_SLOPE_SQL = f"""WITH {LATEST_CTES}, {_SUMMARY_CTE},
pts AS (
  SELECT s.stateFips, s.series, CAST(date_diff('day', s.trough_date, v.date) AS DOUBLE) AS x, CAST(v.pct AS DOUBLE) AS y
  FROM summary s JOIN vp v ON v.stateFips = s.stateFips AND v.series = s.series
    AND v.date BETWEEN s.trough_date AND s.trough_date + INTERVAL 180 DAY
)
SELECT s.stateFips, s.series, count(p.x) AS n,
  CASE WHEN count(p.x) >= 2 AND var_pop(p.x) > 0 THEN regr_slope(p.y, p.x) * 30 END AS slope_30d
FROM summary s LEFT JOIN pts p ON p.stateFips = s.stateFips AND p.series = s.series
GROUP BY s.stateFips, s.series"""

FIRST_BELOW_THRESHOLD_SQL = f"""WITH {LATEST_CTES}
SELECT stateFips, series, min(date) FILTER (WHERE pct < -10) AS first_below,
  arg_min(pct, date) FILTER (WHERE pct < -10) AS pct_then
FROM vp GROUP BY stateFips, series"""

TOP_HARDEST_HIT_STATES_SQL = f"""WITH {LATEST_CTES}, {_SUMMARY_CTE}
SELECT series, CAST(position AS INTEGER) AS position, stateFips, trough_pct, trough_date FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY trough_pct, stateFips) AS position
  FROM summary WHERE stateFips IN ({_STATE_CODES})
) WHERE position <= 10"""

INCOME_GAP_SQL = f"""WITH {LATEST_CTES}
SELECT stateFips, date, CAST(highIncome AS DOUBLE) - CAST(lowIncome AS DOUBLE) AS gap_points FROM cn"""

BAND_SPREAD_BY_QUARTER_SQL = f"""WITH {LATEST_CTES},
g AS (SELECT stateFips, date, CAST(highIncome AS DOUBLE) - CAST(lowIncome AS DOUBLE) AS gap FROM cn)
SELECT stateFips, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  count(*) AS days, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM g WHERE gap IS NOT NULL AND NOT isnan(gap) GROUP BY ALL"""

_EVENTS_CTE = r"""ev AS (
  SELECT statefips, event_date, regexp_replace(lower(trim(event_type)), '[ -]+', '_', 'g') AS event, recorded_at, event_id
  FROM state_events WHERE event_date IS NOT NULL
)"""

TIMELINE_CONTEXT_SQL = f"""WITH {LATEST_CTES}, {_EVENTS_CTE},
m AS (
  SELECT c.stateFips, c.date, e.event_date, e.event,
    row_number() OVER (PARTITION BY c.stateFips, c.date
      ORDER BY e.event_date DESC NULLS LAST, e.recorded_at DESC NULLS LAST, e.event_id DESC NULLS LAST) AS rn
  FROM cn c LEFT JOIN ev e ON (e.statefips = c.stateFips OR e.statefips IS NULL) AND e.event_date <= c.date
)
SELECT stateFips, date, event_date, event FROM m WHERE rn = 1"""

DASHBOARD_EXTRACT_SQL = f"""WITH {STATES_CTE}, {LATEST_CTES}, {_EVENTS_CTE},
m AS (
  SELECT c.stateFips, c.date, e.event,
    row_number() OVER (PARTITION BY c.stateFips, c.date
      ORDER BY e.event_date DESC NULLS LAST, e.recorded_at DESC NULLS LAST, e.event_id DESC NULLS LAST) AS rn
  FROM cn c LEFT JOIN ev e ON (e.statefips = c.stateFips OR e.statefips IS NULL) AND e.event_date <= c.date
  WHERE c.stateFips = 51
)
SELECT i.stateFips, s.state, i.date, CAST(quarter(i.date) AS INTEGER) AS quarter, i.series, i.pct, m.event
FROM isl i JOIN states s ON s.stateFips = i.stateFips
LEFT JOIN m ON m.stateFips = i.stateFips AND m.date = i.date AND m.rn = 1
WHERE i.stateFips = 51"""

ROLLING_7DAY_MEAN_SQL = f"""WITH {LATEST_CTES}
SELECT stateFips, series, date,
  avg(CAST(pct AS DOUBLE)) OVER w AS mean_7d, CAST(count(pct) OVER w AS INTEGER) AS n_days
FROM vp
WINDOW w AS (PARTITION BY stateFips, series ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""WITH {LATEST_CTES}
SELECT a.stateFips, a.series, a.date, b.pct AS prev_pct, CAST(a.pct AS DOUBLE) - CAST(b.pct AS DOUBLE) AS change
FROM vp a LEFT JOIN vp b ON b.stateFips = a.stateFips AND b.series = a.series AND b.date = a.date - INTERVAL 7 DAY"""

DRAWDOWN_SERIES_SQL = f"""WITH {LATEST_CTES},
p AS (SELECT *, max(pct) OVER (PARTITION BY stateFips, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak FROM vp)
SELECT stateFips, series, date, running_peak, CAST(pct AS DOUBLE) - CAST(running_peak AS DOUBLE) AS drawdown FROM p"""

LONGEST_DECLINE_RUN_SQL = f"""WITH {LATEST_CTES},
dec AS (
  SELECT a.stateFips, a.series, a.date FROM vp a JOIN vp b
    ON b.stateFips = a.stateFips AND b.series = a.series AND b.date = a.date - INTERVAL 1 DAY
  WHERE a.pct < b.pct
),
isl2 AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY stateFips, series ORDER BY date) AS INTEGER) AS grp FROM dec
),
runs AS (SELECT stateFips, series, count(*) AS len, min(date) AS s, max(date) AS e FROM isl2 GROUP BY stateFips, series, grp),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stateFips, series ORDER BY len DESC, s) AS rn FROM runs) WHERE rn = 1
),
keys AS (SELECT DISTINCT stateFips, series FROM vp)
SELECT k.stateFips, k.series, CAST(coalesce(b.len, 0) AS INTEGER) AS decline_days, b.s AS run_start, b.e AS run_end
FROM keys k LEFT JOIN best b ON b.stateFips = k.stateFips AND b.series = k.series"""

DAYS_BELOW_BASELINE_SQL = f"""WITH {LATEST_CTES}
SELECT stateFips, series, CAST(year(date) AS INTEGER) AS year, count(*) AS days_observed,
  count(*) FILTER (WHERE pct < 0) AS days_below
FROM vp GROUP BY ALL"""

ANOMALY_ZSCORE_SQL = f"""WITH {LATEST_CTES},
mv AS (
  SELECT a.stateFips, a.series, a.date, CAST(a.pct AS DOUBLE) - CAST(b.pct AS DOUBLE) AS move
  FROM vp a JOIN vp b ON b.stateFips = a.stateFips AND b.series = a.series AND b.date = a.date - INTERVAL 1 DAY
),
st AS (SELECT stateFips, series, avg(move) AS m, stddev_samp(move) AS s FROM mv GROUP BY ALL)
SELECT mv.stateFips, mv.series, mv.date, mv.move, (mv.move - st.m) / st.s AS z
FROM mv JOIN st USING (stateFips, series)
WHERE st.s IS NOT NULL AND st.s <> 0 AND abs((mv.move - st.m) / st.s) > 4"""

CALENDAR_FILL_FORWARD_SQL = f"""WITH {LATEST_CTES},
span AS (SELECT stateFips, min(date) AS lo, max(date) AS hi FROM cn GROUP BY stateFips),
days AS (SELECT stateFips, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
g AS (SELECT d.stateFips, d.date, c.stateFips IS NOT NULL AS observed,
        c.combinedEmployment, c.lowIncome, c.middleIncome, c.highIncome
      FROM days d LEFT JOIN cn c ON c.stateFips = d.stateFips AND c.date = d.date)
SELECT stateFips, date, observed,
  last_value(CASE WHEN NOT isnan(combinedEmployment) THEN combinedEmployment END IGNORE NULLS) OVER w AS combinedEmployment,
  last_value(CASE WHEN NOT isnan(lowIncome) THEN lowIncome END IGNORE NULLS) OVER w AS lowIncome,
  last_value(CASE WHEN NOT isnan(middleIncome) THEN middleIncome END IGNORE NULLS) OVER w AS middleIncome,
  last_value(CASE WHEN NOT isnan(highIncome) THEN highIncome END IGNORE NULLS) OVER w AS highIncome
FROM g
WINDOW w AS (PARTITION BY stateFips ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LINEAR_INTERPOLATION_FILL_SQL = f"""WITH {LATEST_CTES},
span AS (SELECT stateFips, series, min(date) AS lo, max(date) AS hi FROM vp GROUP BY ALL),
days AS (SELECT stateFips, series, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
g AS (SELECT d.*, CAST(v.pct AS DOUBLE) AS v FROM days d LEFT JOIN vp v USING (stateFips, series, date)),
n AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER (PARTITION BY stateFips, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
    last_value(v IGNORE NULLS) OVER (PARTITION BY stateFips, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER (PARTITION BY stateFips, series ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
    first_value(v IGNORE NULLS) OVER (PARTITION BY stateFips, series ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g
)
SELECT stateFips, series, date,
  coalesce(v, pv + (nv - pv) * CAST(date_diff('day', pd, date) AS DOUBLE) / CAST(date_diff('day', pd, nd) AS DOUBLE)) AS value,
  v IS NULL AS interpolated
FROM n"""

MONTH_END_VALUES_SQL = f"""WITH {LATEST_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY stateFips, year(date), month(date) ORDER BY date DESC) AS rn FROM cn)
SELECT stateFips, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, date,
  combinedEmployment, lowIncome, middleIncome, highIncome
FROM r WHERE rn = 1"""

QUARTERLY_STATE_SUMMARY_SQL = f"""WITH {LATEST_CTES}
SELECT stateFips, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, series,
  count(*) AS days, avg(CAST(pct AS DOUBLE)) AS mean_pct, min(pct) AS min_pct, max(pct) AS max_pct
FROM vp GROUP BY ALL"""

PERIOD_ROLLUP_SQL = f"""WITH {LATEST_CTES},
r AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, stateFips, combinedEmployment
      FROM cn WHERE combinedEmployment IS NOT NULL AND NOT isnan(combinedEmployment))
SELECT year, quarter, stateFips,
  CAST(3 - grouping(year) - grouping(quarter) - grouping(stateFips) AS INTEGER) AS level,
  count(*) AS days, avg(CAST(combinedEmployment AS DOUBLE)) AS mean_pct
FROM r GROUP BY ROLLUP (year, quarter, stateFips)"""

CROSS_STATE_DAILY_STATS_SQL = f"""WITH {LATEST_CTES}
SELECT date, series, count(*) AS states, avg(CAST(pct AS DOUBLE)) AS mean_pct,
  stddev_samp(CAST(pct AS DOUBLE)) AS stddev_pct, min(pct) AS min_pct, max(pct) AS max_pct
FROM vp WHERE stateFips IN ({_STATE_CODES}) GROUP BY date, series"""

STATE_VS_NATIONAL_GAP_SQL = f"""WITH {LATEST_CTES},
v AS (SELECT * FROM vp WHERE stateFips IN ({_STATE_CODES})),
m AS (SELECT date, series, avg(CAST(pct AS DOUBLE)) AS all_states_mean FROM v GROUP BY ALL)
SELECT v.stateFips, v.date, v.series, v.pct, m.all_states_mean, CAST(v.pct AS DOUBLE) - m.all_states_mean AS diff
FROM v JOIN m USING (date, series)"""

STATE_RANK_BY_DATE_SQL = f"""WITH {LATEST_CTES},
v AS (SELECT date, stateFips, lowIncome FROM cn
      WHERE lowIncome IS NOT NULL AND NOT isnan(lowIncome) AND stateFips IN ({_STATE_CODES}))
SELECT date, stateFips, lowIncome,
  CAST(rank() OVER (PARTITION BY date ORDER BY lowIncome DESC) AS INTEGER) AS rank,
  percent_rank() OVER (PARTITION BY date ORDER BY lowIncome DESC) AS pct_rank
FROM v"""

QUARTER_PIVOT_SQL = f"""WITH {LATEST_CTES},
v AS (SELECT stateFips, CAST(year(date) AS INTEGER) AS year, quarter(date) AS q, CAST(lowIncome AS DOUBLE) AS x
      FROM cn WHERE lowIncome IS NOT NULL AND NOT isnan(lowIncome))
SELECT stateFips, year, avg(x) FILTER (WHERE q = 1) AS q1, avg(x) FILTER (WHERE q = 2) AS q2,
  avg(x) FILTER (WHERE q = 3) AS q3, avg(x) FILTER (WHERE q = 4) AS q4
FROM v GROUP BY stateFips, year"""

SECTOR_INCOME_CORRELATION_SQL = f"""WITH {LATEST_CTES},
p AS (SELECT n.stateFips, CAST(n.lowIncome AS DOUBLE) AS x, CAST(s.LeisureandHospitality AS DOUBLE) AS y
      FROM cn n JOIN cs s USING (stateFips, date)
      WHERE n.lowIncome IS NOT NULL AND NOT isnan(n.lowIncome)
        AND s.LeisureandHospitality IS NOT NULL AND NOT isnan(s.LeisureandHospitality))
SELECT stateFips, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM p GROUP BY stateFips"""

STATE_PAIR_CORRELATION_SQL = f"""WITH {LATEST_CTES},
v AS (SELECT stateFips, date, CAST(combinedEmployment AS DOUBLE) AS x FROM cn
      WHERE combinedEmployment IS NOT NULL AND NOT isnan(combinedEmployment) AND stateFips IN ({_STATE_CODES}))
SELECT a.stateFips AS state_a, b.stateFips AS state_b, count(*) AS n,
  CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS corr
FROM v a JOIN v b ON a.date = b.date AND a.stateFips < b.stateFips
GROUP BY a.stateFips, b.stateFips HAVING count(*) >= 2"""

EVENT_LABEL_NORMALIZE_SQL = f"""WITH {_EVENTS_CTE}
SELECT statefips, event_date, event, min(event_id) AS event_id, count(*) AS copies FROM ev GROUP BY ALL"""

_WINDOW_CHANGE_CTE = f"""{LATEST_CTES}, {_EVENTS_CTE},
ne AS (SELECT DISTINCT statefips, event_date, event FROM ev WHERE statefips IS NOT NULL),
wc AS (
  SELECT e.statefips, e.event_date, e.event,
    avg(CAST(c.combinedEmployment AS DOUBLE)) FILTER (WHERE c.date < e.event_date) AS before_mean,
    avg(CAST(c.combinedEmployment AS DOUBLE)) FILTER (WHERE c.date >= e.event_date) AS after_mean
  FROM ne e LEFT JOIN cn c ON c.stateFips = e.statefips
    AND c.date BETWEEN e.event_date - INTERVAL 14 DAY AND e.event_date + INTERVAL 13 DAY
    AND c.combinedEmployment IS NOT NULL AND NOT isnan(c.combinedEmployment)
  GROUP BY ALL
)"""

EVENT_WINDOW_CHANGE_SQL = f"""WITH {_WINDOW_CHANGE_CTE}
SELECT statefips, event_date, event, before_mean, after_mean, after_mean - before_mean AS change FROM wc"""

EVENT_TYPE_EFFECT_SQL = f"""WITH {_WINDOW_CHANGE_CTE},
ch AS (SELECT event, after_mean - before_mean AS change FROM wc WHERE after_mean IS NOT NULL AND before_mean IS NOT NULL)
SELECT event, count(*) AS events, avg(change) AS mean_change,
  avg(CASE WHEN change < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM ch GROUP BY event"""

_BAND = """CASE WHEN annual_pay IS NULL OR isnan(annual_pay) THEN NULL
  WHEN annual_pay < 27000 THEN 'low' WHEN annual_pay <= 60000 THEN 'middle' ELSE 'high' END"""

INCOME_BAND_SQL = f"SELECT record_id, annual_pay, {_BAND} AS income_band FROM earnings"

_CURRENT_EARNINGS_CTE = """cur AS (
  SELECT * EXCLUDE (rn, n) FROM (
    SELECT *, row_number() OVER (PARTITION BY earner_id, pay_year ORDER BY reported_at DESC, record_id DESC) AS rn,
      count(*) OVER (PARTITION BY earner_id, pay_year) AS n
    FROM earnings) WHERE rn = 1
)"""

EARNINGS_LATEST_CORRECTION_SQL = """SELECT earner_id, pay_year, record_id, statefips, industry, annual_pay, reported_at, n - 1 AS corrections
FROM (
  SELECT *, row_number() OVER (PARTITION BY earner_id, pay_year ORDER BY reported_at DESC, record_id DESC) AS rn,
    count(*) OVER (PARTITION BY earner_id, pay_year) AS n
  FROM earnings) WHERE rn = 1"""

INCOME_BAND_COUNTS_SQL = f"""WITH {_CURRENT_EARNINGS_CTE},
b AS (SELECT statefips, pay_year, {_BAND} AS income_band, annual_pay FROM cur),
g AS (SELECT statefips, pay_year, income_band, count(*) AS workers, avg(annual_pay) AS mean_pay
      FROM b WHERE income_band IS NOT NULL AND statefips IS NOT NULL GROUP BY ALL)
SELECT *, workers / sum(workers) OVER (PARTITION BY statefips, pay_year) AS share FROM g"""

INDUSTRY_BAND_MIX_SQL = rf"""WITH {_CURRENT_EARNINGS_CTE},
t AS (SELECT trim(industry) AS t, pay_year, {_BAND} AS income_band FROM cur),
s AS (
  SELECT CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      AND TRY_CAST(t AS DECIMAL(38,10)) = floor(TRY_CAST(t AS DECIMAL(38,10)))
    THEN CAST(CAST(floor(TRY_CAST(t AS DECIMAL(38,10))) AS DECIMAL(38,0)) AS VARCHAR) ELSE t END AS sector,
    pay_year, income_band
  FROM t WHERE income_band IS NOT NULL
),
g AS (SELECT sector, pay_year, income_band, count(*) AS workers FROM s GROUP BY ALL)
SELECT *, workers / sum(workers) OVER (PARTITION BY sector, pay_year) AS share FROM g"""

EARNINGS_PERCENTILES_SQL = f"""WITH {_CURRENT_EARNINGS_CTE},
v AS (SELECT statefips, pay_year, annual_pay FROM cur
      WHERE annual_pay IS NOT NULL AND NOT isnan(annual_pay) AND annual_pay >= 0 AND statefips IS NOT NULL)
SELECT statefips, pay_year, count(*) AS workers,
  quantile_cont(annual_pay, 0.25) AS p25, quantile_cont(annual_pay, 0.5) AS p50, quantile_cont(annual_pay, 0.75) AS p75
FROM v GROUP BY statefips, pay_year"""

_FIELD = r"""regexp_replace(
    CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN substr(t, 2, length(t) - 2) ELSE t END,
    '^[ \t]+|[ \t]+$', '', 'g')"""

_LINES_CTE = rf"""body AS (
  SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS b FROM panel_text WHERE line_no <> 1
),
fl AS (
  SELECT file_id, line_no,
    list_transform(list_transform(string_split(b, ','), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')),
      lambda t: {_FIELD}) AS f
  FROM body WHERE b <> ''
)"""

_INT_RE = "[+-]?[0-9]+"
_FLOAT_RE = r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"


def _typed(i: int, kind: str) -> str:
    if kind == "INTEGER":
        return f"CASE WHEN regexp_full_match(f[{i}], '{_INT_RE}') THEN TRY_CAST(f[{i}] AS INTEGER) END"
    return f"CASE WHEN regexp_full_match(f[{i}], '{_FLOAT_RE}') THEN TRY_CAST(f[{i}] AS FLOAT) END"


_TYPED_COLUMNS = ",\n  ".join(
    f"{_typed(i + 1, 'INTEGER' if i < 4 else 'FLOAT')} AS {name}"
    for i, name in enumerate(
        ["year", "month", "day", "statefips", "emp_combined", "emp_combined_inclow", "emp_combined_incmiddle",
         "emp_combined_inchigh", "emp_combined_ss40", "emp_combined_ss60", "emp_combined_ss65", "emp_combined_ss70"]
    )
)

CSV_SCAN_PERMISSIVE_SQL = f"""WITH {_LINES_CTE}
SELECT file_id, line_no,
  {_TYPED_COLUMNS}
FROM fl"""

_KEY_OK = " AND ".join(
    f"coalesce(regexp_full_match(f[{i}], '{_INT_RE}') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL, false)" for i in range(1, 5)
)
_MEASURE_OK = " AND ".join(
    f"coalesce(f[{i}] IN ('', '.', 'NA') OR regexp_full_match(f[{i}], '{_FLOAT_RE}'), false)" for i in range(5, 13)
)

_VERDICT_CTE = f"""{_LINES_CTE},
vd AS (
  SELECT *, CASE WHEN len(f) <> 12 THEN 'field_count' WHEN NOT ({_KEY_OK}) THEN 'bad_key'
    WHEN NOT ({_MEASURE_OK}) THEN 'bad_measure' END AS reason
  FROM fl
)"""

CSV_SCAN_STRICT_SQL = f"WITH {_VERDICT_CTE} SELECT file_id, line_no, reason IS NULL AS accepted, reason FROM vd"

_HEADER_NAMES = (
    "['year', 'month', 'day', 'statefips', 'emp_combined', 'emp_combined_inclow', 'emp_combined_incmiddle', "
    "'emp_combined_inchigh', 'emp_combined_ss40', 'emp_combined_ss60', 'emp_combined_ss65', 'emp_combined_ss70']"
)

_HEADER_CTE = rf"""h AS (
  SELECT file_id, list_transform(string_split(regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', ''), ','),
    lambda x: lower(regexp_replace(x, '^ +| +$', '', 'g'))) AS h
  FROM panel_text WHERE line_no = 1
),
hv AS (
  SELECT f.file_id,
    coalesce(list_bool_and(list_transform(h.h, lambda x: list_contains({_HEADER_NAMES}, x))), false) AS is_header,
    coalesce(h.h = {_HEADER_NAMES}, false) AS header_ok
  FROM (SELECT DISTINCT file_id FROM panel_text) f LEFT JOIN h USING (file_id)
)"""

HEADER_VALIDATION_SQL = f"WITH {_HEADER_CTE} SELECT * FROM hv"

TEXT_FILE_INGEST_SQL = f"""WITH {_VERDICT_CTE}, {_HEADER_CTE}
SELECT file_id, line_no,
  {_TYPED_COLUMNS}
FROM vd JOIN hv USING (file_id) WHERE hv.header_ok AND vd.reason IS NULL"""

FILE_RECONCILIATION_SQL = """SELECT l.file_id, f.declared_rows, l.landed_rows,
  CASE WHEN f.declared_rows IS NULL THEN 'unknown' WHEN l.landed_rows = f.declared_rows THEN 'match'
       WHEN l.landed_rows < f.declared_rows THEN 'short' ELSE 'over' END AS status
FROM (SELECT file_id, count(DISTINCT row_id) AS landed_rows FROM state_daily GROUP BY file_id) l
JOIN panel_files f USING (file_id)"""

REDELIVERED_FILES_SQL = """SELECT file_id, file_name, delivery, copies, delivery > 1 AS is_repeat FROM (
  SELECT file_id, file_name,
    CAST(row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS INTEGER) AS delivery,
    CAST(count(*) OVER (PARTITION BY file_name) AS INTEGER) AS copies
  FROM panel_files) WHERE copies > 1"""

LATE_FILE_REPORT_SQL = """SELECT file_id, delay_hours, delay_hours > 72 AS slow, superseded FROM (
  SELECT f.file_id, date_diff('microsecond', f.published_at, f.received_at) / 3600000000.0 AS delay_hours,
    EXISTS (SELECT 1 FROM panel_files g
            WHERE g.scope_fips IS NOT DISTINCT FROM f.scope_fips
              AND g.coverage_start <= f.coverage_end AND g.coverage_end >= f.coverage_start
              AND g.published_at > f.published_at AND g.received_at < f.received_at) AS superseded
  FROM panel_files f)
WHERE delay_hours > 72 OR superseded"""

_DEDUP_CTE = "dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY row_id) AS rn FROM state_daily) WHERE rn = 1)"


def _sum_over_measures(expr: str) -> str:
    cols = _MEASURES.split(", ")
    return " + ".join(f"CAST(coalesce({expr.format(c=c)}, false) AS BIGINT)" for c in cols)


PANEL_QUALITY_REPORT_SQL = f"""WITH {_DEDUP_CTE}
SELECT file_id, count(*) AS rows,
  count(*) FILTER (WHERE TRY(make_date(year, month, day)) IS NULL) AS bad_date,
  count(*) FILTER (WHERE statefips IS NULL OR statefips NOT IN ({_STATE_CODES})) AS bad_state,
  sum({_sum_over_measures("{c} IS NULL")}) AS null_measures,
  sum({_sum_over_measures("isnan({c})")}) AS nan_measures,
  sum({_sum_over_measures("NOT isnan({c}) AND abs({c}) > 1")}) AS out_of_range
FROM dd GROUP BY file_id"""

UNKNOWN_STATE_ROWS_SQL = f"""WITH {_DEDUP_CTE}
SELECT statefips, count(*) AS rows, min(TRY(make_date(year, month, day))) AS first_date,
  max(TRY(make_date(year, month, day))) AS last_date
FROM dd WHERE statefips IS NULL OR statefips NOT IN ({_STATE_CODES}) GROUP BY statefips"""

RANGE_VIOLATION_QUARANTINE_SQL = f"""WITH {_DEDUP_CTE},
u AS (UNPIVOT (SELECT row_id, {_MEASURES} FROM dd) ON {_MEASURES} INTO NAME measure VALUE value)
SELECT row_id, measure, value FROM u WHERE isnan(value) OR abs(value) > 1"""

INCREMENTAL_FILE_LOAD_SQL = f"""WITH {_DEDUP_CTE}
SELECT row_id, file_id, statefips AS stateFips, TRY(make_date(year, month, day)) AS date,
  emp_combined * CAST(100 AS FLOAT) AS combinedEmployment, emp_combined_inclow * CAST(100 AS FLOAT) AS lowIncome,
  emp_combined_incmiddle * CAST(100 AS FLOAT) AS middleIncome, emp_combined_inchigh * CAST(100 AS FLOAT) AS highIncome
FROM dd"""

STREAM_PANEL_INGEST_SQL = f"""WITH {_DEDUP_CTE}
SELECT row_id, statefips AS stateFips, TRY(make_date(year, month, day)) AS date,
  emp_combined * CAST(100 AS FLOAT) AS combinedEmployment, emp_combined_inclow * CAST(100 AS FLOAT) AS lowIncome,
  emp_combined_incmiddle * CAST(100 AS FLOAT) AS middleIncome, emp_combined_inchigh * CAST(100 AS FLOAT) AS highIncome
FROM dd"""

_BAD_VALUE = " OR ".join(f"coalesce(isnan({c}) OR abs({c}) > 1, false)" for c in _MEASURES.split(", "))

STREAM_QUARANTINE_SQL = f"""WITH {_DEDUP_CTE}
SELECT row_id, CASE WHEN statefips IS NULL THEN 'no_state'
  WHEN statefips NOT IN ({_STATE_CODES}) THEN 'unknown_state'
  WHEN TRY(make_date(year, month, day)) IS NULL THEN 'bad_date'
  WHEN {_BAD_VALUE} THEN 'bad_value' END AS reason
FROM dd"""

STREAM_THRESHOLD_ALERTS_SQL = f"""WITH {_DEDUP_CTE}
SELECT statefips, min(TRY(make_date(year, month, day))) AS alert_date, count(*) AS records
FROM dd WHERE statefips IS NOT NULL AND TRY(make_date(year, month, day)) IS NOT NULL
  AND NOT isnan(emp_combined_inclow) AND emp_combined_inclow < CAST(-0.30 AS FLOAT)
GROUP BY statefips"""

STREAM_FILE_PROGRESS_SQL = """SELECT file_id, count(DISTINCT row_id) AS records,
  count(DISTINCT TRY(make_date(year, month, day))) AS days, min(loaded_at) AS first_loaded
FROM state_daily GROUP BY file_id"""

STAR_SCHEMA_LOAD_SQL = f"""WITH {DATED_CTE}
SELECT 'National' AS table_name, count(*) AS row_count FROM state_daily
UNION ALL SELECT 'Sector', count(*) FROM state_daily
UNION ALL SELECT 'Date', count(*) FROM (SELECT DISTINCT obs_date FROM sd)
UNION ALL SELECT 'State', {len(STATES)}"""

CREATE_ONLY_WRITE_SQL = "SELECT true AS first_ok, true AS second_refused, count(*) AS rows_after FROM state_daily"

PARTITIONED_FACT_WRITE_SQL = f"WITH {NATIONAL_CTE} SELECT *, CAST(year(date) AS INTEGER) AS year FROM national"

SECTOR_STAR_JOIN_SQL = f"""WITH {STATES_CTE}, {DATED_CTE}
SELECT f.statefips AS stateFips, s.state, s.stateCode, f.obs_date AS date, CAST(quarter(f.obs_date) AS INTEGER) AS quarter,
  f.emp_combined_ss40 * CAST(100 AS FLOAT) AS TradeTransportationUtilities,
  f.emp_combined_ss60 * CAST(100 AS FLOAT) AS ProfessionalandBusinessServices,
  f.emp_combined_ss65 * CAST(100 AS FLOAT) AS EducationandHealthServices,
  f.emp_combined_ss70 * CAST(100 AS FLOAT) AS LeisureandHospitality
FROM sd f LEFT JOIN states s ON f.statefips = s.stateFips"""

BAND_RECOVERY_BREADTH_SQL = f"""WITH {LATEST_CTES}
SELECT date, series, count(*) AS states, count(*) FILTER (WHERE pct >= 0) AS recovered_states,
  CAST(count(*) FILTER (WHERE pct >= 0) AS DOUBLE) / count(*) AS share_recovered
FROM vp WHERE stateFips IN ({_STATE_CODES}) GROUP BY date, series"""

PUBLICATION_LAG_SQL = f"""WITH {_DEDUP_CTE},
pf AS (SELECT file_id, count(*) AS rows, min(TRY(make_date(year, month, day))) AS first_date,
         max(TRY(make_date(year, month, day))) AS last_date FROM dd GROUP BY file_id)
SELECT pf.file_id, pf.rows, pf.first_date, pf.last_date, f.published_at,
  CAST(date_diff('day', pf.last_date, CAST(f.published_at AS DATE)) AS INTEGER) AS lag_days
FROM pf LEFT JOIN panel_files f USING (file_id)"""

_PUBLISHED = {
    "combinedEmployment": "emp_combined",
    "lowIncome": "emp_combined_inclow",
    "middleIncome": "emp_combined_incmiddle",
    "highIncome": "emp_combined_inchigh",
    "TradeTransportationUtilities": "emp_combined_ss40",
    "ProfessionalandBusinessServices": "emp_combined_ss60",
    "EducationandHealthServices": "emp_combined_ss65",
    "LeisureandHospitality": "emp_combined_ss70",
}

# Newest valid value of each measure among the candidates of a state and day (rn 1 is the newest; copies of a record tie).
_CURATED_CTE = f"""{LATEST_CTES},
aged AS (
  SELECT *, dense_rank() OVER (PARTITION BY statefips, date
    ORDER BY published_at DESC NULLS LAST, received_at DESC NULLS LAST, file_id DESC, line_no DESC) AS age
  FROM cand WHERE statefips IN ({_STATE_CODES})
),
valid AS (
  SELECT statefips AS stateFips, date, n.name, arg_min(n.value, age) * CAST(100 AS FLOAT) AS pct, min(age) AS age
  FROM aged, (VALUES {', '.join(f"('{n}', {m})" for n, m in _PUBLISHED.items())}) n(name, value)
  WHERE n.value IS NOT NULL AND NOT isnan(n.value) AND abs(n.value) <= 1 GROUP BY ALL
),
curated AS (
  SELECT stateFips, date, {', '.join(f"max(pct) FILTER (WHERE name = '{n}') AS {n}" for n in _PUBLISHED)},
    CAST(count(*) FILTER (WHERE age > 1) AS INTEGER) AS patched
  FROM valid GROUP BY ALL
)"""

CURATED_PANEL_PUBLISH_SQL = f"WITH {_CURATED_CTE} SELECT * FROM curated"

PENDING_DELIVERY_IMPACT_SQL = f"""WITH {LATEST_CTES},
ingested AS ({TEXT_FILE_INGEST_SQL}),
both_sides AS (
  SELECT *, false AS pending FROM cand
  UNION ALL
  SELECT i.file_id, i.line_no, i.statefips, TRY(make_date(i.year, i.month, i.day)), {_MEASURES}, f.published_at, f.received_at, true
  FROM ingested i LEFT JOIN panel_files f USING (file_id)
  WHERE i.statefips IS NOT NULL AND TRY(make_date(i.year, i.month, i.day)) IS NOT NULL
),
merged AS (
  SELECT * FROM both_sides
  QUALIFY row_number() OVER (PARTITION BY statefips, date
    ORDER BY published_at DESC NULLS LAST, received_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
),
figures AS (
  SELECT m.statefips AS stateFips, m.date, n.series, n.old_value * CAST(100 AS FLOAT) AS old_pct, n.new_value * CAST(100 AS FLOAT) AS new_pct,
    l.file_id IS NULL AS new_day, m.file_id
  FROM merged m LEFT JOIN latest l ON m.statefips = l.statefips AND m.date = l.date,
    (VALUES {', '.join(f"('{n}', l.{m}, m.{m})" for n, m in _PUBLISHED.items())}) n(series, old_value, new_value)
  WHERE m.pending
)
SELECT stateFips, date, series, old_pct, new_pct, CAST(new_pct AS DOUBLE) - CAST(old_pct AS DOUBLE) AS change, new_day, file_id
FROM figures WHERE old_pct IS DISTINCT FROM new_pct"""

WORKFORCE_WEIGHTED_INDEX_SQL = f"""WITH {LATEST_CTES},
weights AS (
  SELECT statefips AS stateFips, income_band || 'Income' AS series, CAST(workers AS DOUBLE) AS weight
  FROM ({INCOME_BAND_COUNTS_SQL}) WHERE pay_year = 2019 AND statefips IN ({_STATE_CODES})
),
whole AS (SELECT series, sum(weight) AS whole FROM weights GROUP BY series)
SELECT date, series, count(*) AS states, sum(weight * CAST(pct AS DOUBLE)) / sum(weight) AS index_pct, sum(weight) / max(whole) AS coverage
FROM isl JOIN weights USING (stateFips, series) JOIN whole USING (series)
WHERE pct IS NOT NULL AND NOT isnan(pct) GROUP BY date, series"""

INCOME_BAND_TRANSITIONS_SQL = f"""WITH {_CURRENT_EARNINGS_CTE},
b AS (SELECT earner_id, statefips, pay_year, band FROM (SELECT *, {_BAND} AS band FROM cur) WHERE band IS NOT NULL),
g AS (
  SELECT a.statefips, a.pay_year, a.band AS from_band, coalesce(n.band, 'none') AS to_band, count(*) AS workers
  FROM b a LEFT JOIN b n ON a.earner_id = n.earner_id AND n.pay_year = a.pay_year + 1
  WHERE a.statefips IS NOT NULL AND a.pay_year < (SELECT max(pay_year) FROM b) GROUP BY ALL
)
SELECT *, workers / sum(workers) OVER (PARTITION BY statefips, pay_year, from_band) AS share FROM g"""

STATE_BAND_GAP_RANKING_SQL = f"""WITH {STATES_CTE}, spread AS ({BAND_SPREAD_BY_QUARTER_SQL})
SELECT year, quarter, stateFips, state, mean_gap,
  CAST(rank() OVER (PARTITION BY year, quarter ORDER BY mean_gap DESC) AS INTEGER) AS rank
FROM spread JOIN states USING (stateFips)"""

EVENT_MATCHED_EFFECT_SQL = f"""WITH {_CURATED_CTE}, {_EVENTS_CTE},
ne AS (SELECT DISTINCT statefips, event_date, event FROM ev WHERE statefips IS NOT NULL),
level AS (SELECT stateFips AS fips, date, CAST(combinedEmployment AS DOUBLE) AS v FROM curated WHERE combinedEmployment IS NOT NULL),
pairs AS (
  SELECT e.statefips, e.event_date, e.event, o.fips AS other,
    count(*) FILTER (WHERE a.date < e.event_date) AS n1, count(*) FILTER (WHERE a.date >= e.event_date) AS n2,
    stddev_pop(a.v - o.v) FILTER (WHERE a.date < e.event_date) AS spread,
    avg(a.v - o.v) FILTER (WHERE a.date >= e.event_date) - avg(a.v - o.v) FILTER (WHERE a.date < e.event_date) AS moved
  FROM ne e JOIN level a ON a.fips = e.statefips AND a.date BETWEEN e.event_date - 28 AND e.event_date + 13
    JOIN level o ON o.date = a.date AND o.fips <> a.fips
  GROUP BY ALL
),
eligible AS (
  SELECT * FROM pairs p WHERE n1 >= 14 AND n2 >= 7 AND NOT EXISTS (
    SELECT 1 FROM ne x WHERE x.statefips = p.other AND x.event = p.event AND x.event_date BETWEEN p.event_date - 28 AND p.event_date + 13)
),
chosen AS (SELECT * FROM eligible QUALIFY row_number() OVER (PARTITION BY statefips, event_date, event ORDER BY spread, other) <= 5)
SELECT e.statefips, e.event_date, e.event, coalesce(list_sort(list(c.other) FILTER (WHERE c.other IS NOT NULL)), []) AS matched, avg(c.moved) AS effect
FROM ne e LEFT JOIN chosen c USING (statefips, event_date, event) GROUP BY ALL"""

_DIFFERS = " + ".join(f"CAST(l.{c} IS DISTINCT FROM a.{c} AS INTEGER)" for c in _MEASURES.split(", "))

DELIVERY_WITHDRAWAL_SQL = f"""WITH {LATEST_CTES},
faulty AS (SELECT file_id FROM ({FILE_RECONCILIATION_SQL}) WHERE status IN ('short', 'over')),
after_all AS (
  SELECT * FROM cand WHERE file_id NOT IN (SELECT file_id FROM faulty)
  QUALIFY row_number() OVER (PARTITION BY statefips, date
    ORDER BY published_at DESC NULLS LAST, received_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
)
SELECT l.statefips, l.date, l.file_id AS old_file_id, a.file_id AS new_file_id, a.file_id IS NULL AS removed, {_DIFFERS} AS changed_measures
FROM latest l LEFT JOIN after_all a ON l.statefips = a.statefips AND l.date = a.date
WHERE l.file_id IN (SELECT file_id FROM faulty)"""

STREAM_COMPLETE_DELIVERIES_SQL = f"""SELECT i.row_id, s.file_id, i.* EXCLUDE (row_id)
FROM ({STREAM_PANEL_INGEST_SQL}) i JOIN (SELECT DISTINCT row_id, file_id FROM state_daily) s USING (row_id)
WHERE s.file_id IN (SELECT file_id FROM ({FILE_RECONCILIATION_SQL}) WHERE landed_rows >= declared_rows)"""
