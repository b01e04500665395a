"""Approximate jobs stay within their stated error bounds against exact brute force."""

import math

import duckdb

from panelmart.plans import analytics


def _rank_ok(values, got, p, slack=0.01):
    """`got` is a member of values whose 1-based ascending rank lies within slack * n of ceil(p * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(slack * n, 1)


def test_approx_distinct_days(spark, odd):
    got = {(r.file_id, r.statefips): r.approx_days for r in analytics.approx_distinct_days(spark, odd).collect()}
    exact = duckdb.sql(
        f"""SELECT file_id, statefips, count(DISTINCT TRY(make_date(year, month, day))) AS n
        FROM '{odd}/state_daily.parquet'
        WHERE statefips IS NOT NULL AND TRY(make_date(year, month, day)) IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for f, s, n in exact:
        est = got[(f, s)]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (f, s, n, est)


def test_approx_band_quantiles(spark, small):
    long = analytics.income_series_long(spark, small).where("pct IS NOT NULL AND NOT isnan(pct)").toPandas()
    long["year"] = [d.year for d in long["date"]]
    long["quarter"] = [(d.month - 1) // 3 + 1 for d in long["date"]]
    groups = {k: list(g["pct"]) for k, g in long.groupby(["year", "quarter", "series"])}
    out = analytics.approx_band_quantiles(spark, small).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.year, r.quarter, r.series)]
        assert r.n == len(vals)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, p), (r, p)


def test_earnings_percentiles_approx(spark, odd):
    cur = analytics.earnings_latest_correction(spark, odd).where(
        "annual_pay IS NOT NULL AND NOT isnan(annual_pay) AND annual_pay >= 0 AND statefips IS NOT NULL"
    ).toPandas()
    groups = {k: list(g["annual_pay"]) for k, g in cur.groupby(["statefips", "pay_year"])}
    out = analytics.earnings_percentiles_approx(spark, odd).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.statefips, r.pay_year)]
        assert r.workers == len(vals)
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, p), (r, p)
