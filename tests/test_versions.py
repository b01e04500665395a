"""Star versions, delivery summaries and forecasts from past states of the panel."""

import datetime

import pytest
from pyspark.sql import functions as F

from panelmart.operators import vintage
from panelmart.operators.backtest import forecast_backtest
from panelmart.plans import analytics, summaries
from panelmart.plans.versions import StarVersions, star_version_publish
from panelmart.sources import read_panel_files, read_state_daily
from tests.compare import assert_same_rows, duck


def as_known(spark, data_dir, day):
    """Candidates of the files received up to the end of `day`."""
    return analytics.vintage_candidates(spark, data_dir).where(F.col("received_at") < F.lit(day + datetime.timedelta(1)))


def test_versions_hold_what_was_known(spark, odd, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS star_versions")
    first = star_version_publish(spark, odd, scratch, "star_versions", max_versions=2).toPandas()
    shown = spark.table("star_versions.National").count()
    rows = star_version_publish(spark, odd, scratch, "star_versions").collect()
    counts = {(r.version, r.table_name): (r.row_count, r.added_rows, r.changed_rows) for r in rows}
    versions = sorted({v for v, _ in counts})
    assert shown == counts[versions[1], "National"][0]
    assert all(counts[r.version, r.table_name] == (r.row_count, r.added_rows, r.changed_rows) for r in first.itertuples())
    store, before = StarVersions(spark, scratch), {}
    for v in versions[:3] + versions[-1:]:
        latest = vintage.latest_vintage(as_known(spark, odd, v))
        assert_same_rows(store.read("National", v).drop("version"), vintage.current_national(latest).toPandas())
        now = {(r[0], r[1]): str(r[2:]).replace("-0.0,", "0.0,") for r in vintage.current_sector(latest).collect()}
        assert {(r[0], r[1]) for r in store.read("Sector", v).select("stateFips", "date").collect()} == set(now)
        if v != versions[-1]:
            changed = sum(now[k] != before[k] for k in now if k in before)
            assert counts[v, "Sector"] == (len(now), len(set(now) - set(before)), changed)
            before = now
    assert_same_rows(spark.table("star_versions.Sector"), vintage.current_sector(vintage.latest_vintage(as_known(spark, odd, versions[-1]))).toPandas())
    assert spark.table("star_versions.State").count() == 55 == counts[versions[0], "State"][1]


def test_a_stopped_version_stays_unseen(spark, small, scratch, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS stopped_versions")
    star_version_publish(spark, small, scratch, "stopped_versions", max_versions=1)
    before = spark.table("stopped_versions.Date").count()
    late = spark.sql("SELECT date'2030-01-31' AS version, date'2030-01-01' AS date, 1 AS quarter")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop)  # after the tables are written, before the marker
        with pytest.raises(RuntimeError):
            StarVersions(spark, scratch).add({"Date": late}, [datetime.date(2030, 1, 31)])
    assert spark.read.parquet(f"{scratch}/Date").where("year(version) = 2030").count() == 1
    assert spark.table("stopped_versions.Date").count() == before == StarVersions(spark, scratch).read("Date").count()


@pytest.mark.parametrize("files_per_batch", [None, 3])
def test_quartiles_from_summaries(spark, odd, scratch, files_per_batch):
    got = summaries.delivery_quantile_store(spark, odd, scratch, files_per_batch).collect()
    values = duck(odd, """
        SELECT p.period, CAST(date_trunc(p.period, f.received_at) AS DATE) AS start, file_id, n.series, n.value
        FROM (SELECT DISTINCT ON (row_id) * FROM state_daily) s JOIN panel_files f USING (file_id),
          (VALUES ('month'), ('quarter'), ('year')) p(period), (VALUES ('emp_combined', emp_combined), ('emp_combined_ss70', emp_combined_ss70)) n(series, value)
        WHERE n.value IS NOT NULL AND NOT isnan(n.value)""")
    groups = {(p, s.date(), m): g for (p, s, m), g in values.groupby(["period", "start", "series"])}
    mine = {(r.period, r.period_start, r.series): r for r in got if r.series in ("emp_combined", "emp_combined_ss70")}
    assert set(mine) == set(groups)
    for key, g in groups.items():
        r, ordered = mine[key], sorted(g["value"])
        assert (r.files, r.n, r.lowest, r.highest) == (g["file_id"].nunique(), len(g), ordered[0], ordered[-1])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            want, slack = -(-p * len(ordered) // 1), max(1, 0.01 * len(ordered))
            ranks = [i for i, v in enumerate(ordered, 1) if v == q]
            assert ranks and ranks[0] - slack <= want <= ranks[-1] + slack
    assert summaries.delivery_quantile_store(spark, odd, scratch).count() == len(got)


def test_forecasts_use_only_what_was_known(spark, odd):
    candidates = analytics.vintage_candidates(spark, odd)
    rows = {(r.origin, r.stateFips, r.series): r for r in forecast_backtest(candidates).collect()}
    origin = sorted({k[0] for k in rows})[len({k[0] for k in rows}) // 2]
    received_later = F.col("received_at") >= F.lit(origin + datetime.timedelta(1))
    other = candidates.withColumn("emp_combined_inclow", F.when(received_later, F.lit(0.5).cast("float")).otherwise(F.col("emp_combined_inclow")))
    again = {(r.origin, r.stateFips, r.series): r for r in forecast_backtest(other).collect()}
    same = [k for k in rows if k[0] <= origin and k in again]
    assert same and all(rows[k][3:6] == again[k][3:6] for k in same)
    known = vintage.current_national(vintage.latest_vintage(as_known(spark, odd, origin))).where(F.col("date") <= origin)
    known = {(r.stateFips, r.date): r.lowIncome for r in known.where("lowIncome is not null and not isnan(lowIncome)").collect()}
    now = {(r.stateFips, r.date): r.lowIncome for r in analytics.current_national(spark, odd).where("lowIncome is not null and not isnan(lowIncome)").collect()}
    expected = {}
    for state, date in sorted(known):
        if (state, origin + datetime.timedelta(28)) in now:
            expected[state] = (date, known[state, date], now[state, origin + datetime.timedelta(28)])
    assert {k[1]: (r.last_date, r.last_pct, r.actual_pct) for k, r in rows.items() if k[0] == origin and k[2] == "lowIncome"} == expected
    assert all(r.forecast_pct == r.forecast_pct for r in rows.values())
