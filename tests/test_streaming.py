"""Streaming jobs restart from their checkpoint without losing or repeating records."""

import functools
import glob
import math
import os
import shutil

from pyspark.sql import functions as F

from panelmart.operators import model
from panelmart.plans import analytics
from panelmart.streaming import panel as streams


def _rows(df):
    def fix(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=repr)


def test_ingest_restart_is_exactly_once(spark, odd, scratch):
    first = streams.stream_panel_ingest(spark, odd, scratch).count()
    second = streams.stream_panel_ingest(spark, odd, scratch)
    distinct = spark.read.parquet(f"{odd}/state_daily.parquet").select("row_id").distinct().count()
    assert first == distinct
    assert second.count() == distinct
    assert second.select("row_id").distinct().count() == distinct


def test_quarantine_restart(spark, odd, scratch):
    a = streams.stream_quarantine(spark, odd, scratch).count()
    b = streams.stream_quarantine(spark, odd, scratch).count()
    assert a == b == spark.read.parquet(f"{odd}/state_daily.parquet").select("row_id").distinct().count()


def test_quarantine_carries_only_bad_records_whole(spark, odd, scratch, monkeypatch):
    carried, first_landings = [], streams.first_landings
    monkeypatch.setattr(streams, "first_landings", lambda rows: carried.append(rows.columns) or first_landings(rows))
    streams.stream_quarantine(spark, odd, scratch)
    fact = ["row_id", *[f.name for f in model.income_fact(spark.read.parquet(f"{odd}/state_daily.parquet")).schema]]
    assert carried == [[*fact, "reason", "record"]]
    landed = spark.read.parquet(f"{odd}/state_daily.parquet").dropDuplicates(["row_id"]).withColumn("reason", streams.quarantine_reason())
    good, bad = landed.where("reason IS NULL"), landed.where("reason IS NOT NULL")
    assert _rows(spark.read.parquet(f"{scratch}/fact").select(*fact)) == _rows(good.select("row_id", *model.fact_columns(model.NATIONAL)))
    assert _rows(spark.read.parquet(f"{scratch}/quarantine").select(*bad.columns)) == _rows(bad)


def test_quarantine_keeps_one_record_of_each_id(spark, scratch):
    """Made-up records: two with the same id, two without an id, one without any value."""
    days = [(1, 51, 2021, 3, 5), (1, 51, 2021, 3, 5), (None, 51, 2021, 3, 6), (None, 51, 2021, 3, 6), (2, None, None, None, None), (3, 51, 2021, 2, 30)]
    rows = spark.createDataFrame(days, "row_id long, statefips int, year int, month int, day int")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in streams.LANDED_SCHEMA if f.name not in rows.columns]
    rows.select("*", *blank).select(*streams.LANDED_COLUMNS).write.parquet(f"{scratch}/in/state_daily.parquet")
    got = _rows(streams.stream_quarantine(spark, f"{scratch}/in", f"{scratch}/out"))
    assert got == sorted([(1, None), (None, None), (2, "no_state"), (3, "bad_date")], key=repr)


def test_latest_value_matches_batch_merge(spark, odd, scratch):
    got = streams.stream_latest_value(spark, odd, odd, scratch)
    again = streams.stream_latest_value(spark, odd, odd, scratch)
    want = analytics.latest_vintage_panel(spark, odd)
    key = ["statefips", "date"]
    assert got.count() == want.count() == again.count()
    assert _rows(got) == _rows(want)
    assert again.groupBy(*key).count().where("count > 1").count() == 0


def test_windowed_arrivals_count_every_record_once(spark, small, scratch):
    out = streams.stream_windowed_arrivals(spark, small, scratch)
    total = out.agg({"records": "sum"}).collect()[0][0]
    landed = spark.read.parquet(f"{small}/state_daily.parquet").count()
    # Windows still open when the stream stops are not emitted in append mode; all others hold every record of their hour.
    assert 0 < total <= landed
    hours = spark.read.parquet(f"{small}/state_daily.parquet").groupBy(F.date_trunc("hour", "loaded_at").alias("h")).count()
    want = {str(r.h): r["count"] for r in hours.collect()}
    got = {str(r.h): r.records for r in out.select(F.col("window_start").cast("timestamp_ntz").alias("h"), "records").collect()}
    assert got == {h: n for h, n in want.items() if h in got}
    last = max(want)
    assert set(want) - set(got) <= {h for h in want if h[:10] == last[:10]}
    assert out.where("window_end <= window_start").count() == 0



def test_ingest_picks_up_new_files_across_runs(spark, odd, scratch):
    """The landed table is split by landing time into four parts that arrive one run at a time."""
    landed = spark.read.parquet(f"{odd}/state_daily.parquet")
    times = sorted(r[0] for r in landed.select("loaded_at").distinct().collect())
    cuts = [None, *(times[len(times) * i // 4] for i in range(1, 4)), None]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    work = f"{scratch}/work"
    counts = []
    for i in range(4):
        part = landed
        if cuts[i] is not None:
            part = part.where(F.col("loaded_at") >= F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            part = part.where(F.col("loaded_at") < F.lit(cuts[i + 1]))
        part.coalesce(1).write.parquet(f"{scratch}/staging{i}")
        (written,) = glob.glob(f"{scratch}/staging{i}/*.parquet")
        shutil.copy(written, f"{landing}/state_daily_{i:02d}.parquet")
        counts.append(streams.stream_panel_ingest(spark, landing, work).count())
    distinct = landed.select("row_id").distinct().count()
    assert counts == sorted(counts) and counts[0] < counts[-1] == distinct
    final = streams.stream_panel_ingest(spark, landing, work)
    assert final.count() == distinct and final.select("row_id").distinct().count() == distinct


def _landings(spark, odd, scratch):
    """The same records as one file, as a folder of part files, and as several landed files."""
    landed = spark.read.parquet(f"{odd}/state_daily.parquet")
    folder = f"{scratch}/folder"
    landed.repartition(3).write.parquet(f"{folder}/state_daily.parquet")
    several = f"{scratch}/several"
    os.makedirs(several)
    for i, part in enumerate(sorted(glob.glob(f"{folder}/state_daily.parquet/*.parquet"))):
        shutil.copy(part, f"{several}/state_daily_{i}.parquet")
    return {"file": odd, "folder": folder, "several": several}


def test_streams_read_files_and_folders_alike(spark, odd, scratch):
    jobs = {
        "ingest": streams.stream_panel_ingest,
        "dedup": streams.stream_dedup_rows,
        "quarantine": streams.stream_quarantine,
        "alerts": streams.stream_threshold_alerts,
        "progress": streams.stream_file_progress,
        "arrivals": streams.stream_windowed_arrivals,
        "latest": functools.partial(streams.stream_latest_value, files_dir=odd),
    }
    places = _landings(spark, odd, scratch)
    for name, job in jobs.items():
        got = {place: _rows(job(spark, path, work_dir=f"{scratch}/{name}-{place}")) for place, path in places.items()}
        assert got["file"] and got["file"] == got["folder"] == got["several"], name


def test_small_batches_in_any_order_lose_and_repeat_nothing(spark, odd, scratch):
    """Parts arrive one a batch, neither in order of landing time nor of id, and copies of a record in different parts."""
    landed = spark.read.parquet(f"{odd}/state_daily.parquet")
    # the newest landings come first, then the others dealt out at random, then some that were there before
    newest = landed.agg(F.max("loaded_at")).first()[0]
    shuffled = f"{scratch}/shuffled/state_daily.parquet"
    landed.where(F.col("loaded_at") == F.lit(newest)).coalesce(1).write.parquet(shuffled)
    landed.repartition(3, F.rand(5)).write.mode("append").parquet(shuffled)
    landed.where("row_id % 7 = 0").coalesce(1).write.mode("append").parquet(shuffled)
    jobs = {
        "ingest": streams.stream_panel_ingest,
        "dedup": streams.stream_dedup_rows,
        "quarantine": streams.stream_quarantine,
        "alerts": streams.stream_threshold_alerts,
        "progress": streams.stream_file_progress,
    }
    for name, job in jobs.items():
        want = _rows(job(spark, odd, work_dir=f"{scratch}/{name}-whole"))
        got = _rows(job(spark, f"{scratch}/shuffled", work_dir=f"{scratch}/{name}-parts", files_per_trigger=1))
        assert got == want, name
    distinct = landed.select("row_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/ingest-parts/national").count() == distinct


def test_latest_value_survives_a_stop_while_it_writes(spark, odd, scratch):
    """A version that was written in part and never committed is not read."""
    want = _rows(streams.stream_latest_value(spark, odd, odd, scratch))
    newest = max(glob.glob(f"{scratch}/current/version-*"))
    half = f"{scratch}/current/version-999"
    os.makedirs(half)
    part = glob.glob(f"{newest}/*.parquet")[0]
    shutil.copy(part, f"{half}/part-0.parquet")
    assert _rows(streams.stream_latest_value(spark, odd, odd, scratch)) == want
