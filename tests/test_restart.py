"""Loads that stop midway and rerun end with every row exactly once."""

import math

import pytest

from panelmart.operators import model
from panelmart.plans import analytics, ingest, publish
from panelmart.session import new_database
from panelmart.sources import sinks
from tests.compare import assert_same_rows


def _rows(df):
    def fix(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=repr)


def _same(a, b):
    """Equal multisets of rows, NaN equal to NaN."""
    return _rows(a) == _rows(b)


def test_incremental_load_survives_stops(spark, small, scratch):
    target = f"{scratch}/national"
    first = ingest.incremental_file_load(spark, small, target, files_per_batch=2, max_batches=1)
    assert first.count() > 0
    # A batch written but never committed is invisible and redone.
    batch = spark.createDataFrame([(10**18,)], "file_id long")
    rows = spark.createDataFrame([], ingest.NATIONAL_ROWS_SCHEMA)
    rows.write.parquet(f"{target}/data/run_id=orphan")
    assert batch.count() == 1
    ingest.incremental_file_load(spark, small, target, files_per_batch=3, max_batches=1)
    final = ingest.incremental_file_load(spark, small, target, files_per_batch=2)
    again = ingest.incremental_file_load(spark, small, target, files_per_batch=5)
    landed = analytics.landing_dedup(spark, small)
    expected = landed.select("row_id", "file_id", *model.fact_columns(model.NATIONAL))
    assert _same(final, expected)
    assert again.count() == final.count()


def test_upsert_merge_is_batch_independent(spark, odd, scratch):
    a = ingest.panel_upsert_merge(spark, odd, f"{scratch}/a", files_per_batch=7, max_batches=2)
    assert a.count() > 0
    a = ingest.panel_upsert_merge(spark, odd, f"{scratch}/a", files_per_batch=11)
    b = ingest.panel_upsert_merge(spark, odd, f"{scratch}/b", files_per_batch=1000)
    latest = analytics.latest_vintage_panel(spark, odd)
    assert _same(a, latest)
    assert _same(b, latest)


def test_text_ingest_rerun_adds_nothing(spark, odd, scratch):
    from panelmart.sources.csvfiles import header_check, validate_lines

    first = ingest.text_file_ingest(spark, odd, scratch, files_per_batch=10)
    n = first.count()
    again = ingest.text_file_ingest(spark, odd, scratch, files_per_batch=10)
    assert again.count() == n
    lines = spark.read.parquet(f"{odd}/panel_text.parquet")
    headers = header_check(lines)
    bad_files = spark.read.parquet(f"{scratch}/rejected_files")
    assert bad_files.count() == headers.where("NOT header_ok").count()
    good = headers.where("header_ok").select("file_id")
    verdict = validate_lines(lines.join(good, "file_id", "left_semi"))
    bad_lines = spark.read.parquet(f"{scratch}/rejected_lines")
    assert bad_lines.count() == verdict.where("NOT accepted").count()
    assert n == verdict.where("accepted").count()


def test_star_load_refuses_existing_targets(spark, small):
    db = new_database(spark)
    counts = {r.table_name: r.row_count for r in publish.star_schema_load(spark, small, db).collect()}
    n = spark.read.parquet(f"{small}/state_daily.parquet").count()
    assert counts["National"] == n and counts["Sector"] == n and counts["State"] == 55
    assert counts["Date"] == analytics.date_dimension(spark, small).count()
    with pytest.raises(sinks.TargetExists):
        publish.star_schema_load(spark, small, db)
    assert spark.table(f"`{db}`.`National`").count() == n


def test_star_load_resumes_after_a_stop(spark, small, scratch):
    db = new_database(spark)
    stage = f"{scratch}/stage"
    tables = publish.build_star(spark, publish.read_panel(spark, small))
    # The stopped run: National staged and registered, Sector staged, Date half written.
    sinks.stage(tables["National"], f"{stage}/National")
    sinks.register(spark, sinks.qualified(db, "National"), f"{stage}/National")
    sinks.stage(tables["Sector"], f"{stage}/Sector")
    tables["Date"].limit(3).write.parquet(f"{stage}/Date")
    import os

    os.remove(f"{stage}/Date/_SUCCESS")
    first = {r.table_name: r.row_count for r in publish.resume_star_load(spark, small, db, stage).collect()}
    second = {r.table_name: r.row_count for r in publish.resume_star_load(spark, small, db, stage).collect()}
    clean = {r.table_name: r.row_count for r in publish.star_schema_load(spark, small).collect()}
    assert first == clean and second == clean


def test_create_only_write(spark, small, scratch):
    row = publish.create_only_write(spark, small, f"{scratch}/national").collect()[0]
    assert row.first_ok and row.second_refused
    assert row.rows_after == spark.read.parquet(f"{small}/state_daily.parquet").count()


def test_partitioned_write_reads_back_all_rows(spark, odd):
    df = publish.partitioned_fact_write(spark, odd)
    national = analytics.income_fact(spark, odd)
    assert df.count() == national.count()
    assert df.where("year IS NULL").count() == national.where("date IS NULL").count()
    assert_same_rows(
        df.drop("year"),
        national.toPandas(),
    )


def test_revision_history_over_slices(spark, odd):
    from panelmart.operators import vintage
    from panelmart.plans import reference_sql
    from tests.compare import assert_same_rows, duck

    cand = vintage.vintage_candidates(
        spark.read.parquet(f"{odd}/state_daily.parquet"), spark.read.parquet(f"{odd}/panel_files.parquet")
    )
    assert_same_rows(vintage.revision_history(cand), duck(odd, reference_sql.REVISION_HISTORY_SQL))
    for most in (0, 2):  # all states and days over slices, then only those restated often
        assert_same_rows(vintage.revision_history(cand, most), duck(odd, reference_sql.REVISION_HISTORY_SQL))


def test_late_file_report_sliced_path(spark, odd):
    """Every covered day takes the sliced running maximum."""
    from panelmart.operators import quality
    from panelmart.plans import reference_sql
    from tests.compare import assert_same_rows, duck

    files = spark.read.parquet(f"{odd}/panel_files.parquet")
    assert_same_rows(quality.late_file_report(files), duck(odd, reference_sql.LATE_FILE_REPORT_SQL))


def test_loaders_take_files_missing_from_the_manifest(spark, small, scratch):
    """A copy of the tables whose manifest lacks one landed file."""
    import os
    import shutil

    data = f"{scratch}/data"
    os.makedirs(data)
    shutil.copy(f"{small}/state_daily.parquet", f"{data}/state_daily.parquet")
    files = spark.read.parquet(f"{small}/panel_files.parquet")
    dropped = spark.read.parquet(f"{small}/state_daily.parquet").select("file_id").first()[0]
    files.where(files.file_id != dropped).coalesce(1).write.parquet(f"{scratch}/pf")
    (part,) = [f for f in os.listdir(f"{scratch}/pf") if f.endswith(".parquet")]
    shutil.copy(f"{scratch}/pf/{part}", f"{data}/panel_files.parquet")
    loaded = ingest.incremental_file_load(spark, data, f"{scratch}/target")
    assert loaded.count() == analytics.landing_dedup(spark, data).count()
    assert loaded.where(loaded.file_id == dropped).count() > 0
    current = ingest.panel_upsert_merge(spark, data, f"{scratch}/current")
    assert _same(current, analytics.latest_vintage_panel(spark, data))


def test_redelivered_files_over_slices(spark, odd):
    from panelmart.operators import quality
    from panelmart.plans import reference_sql
    from tests.compare import assert_same_rows, duck

    files = spark.read.parquet(f"{odd}/panel_files.parquet")
    assert_same_rows(quality.redelivered_files(files), duck(odd, reference_sql.REDELIVERED_FILES_SQL))


def test_a_reused_staging_folder_is_refused(spark, small, scratch):
    """The live tables of one database stay as they are when another load names their folder."""
    from panelmart.session import new_database

    first, second = new_database(spark), new_database(spark)
    publish.star_schema_load(spark, small, first, f"{scratch}/stage")
    before = spark.table(f"`{first}`.`National`").count()
    with pytest.raises(Exception, match="(?i)already exists"):
        publish.star_schema_load(spark, small, second, f"{scratch}/stage")
    assert spark.table(f"`{first}`.`National`").count() == before


def test_a_run_stopped_before_its_commit_is_redone(spark, small, scratch, monkeypatch):
    from panelmart.plans.ledger import FileLedger

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(FileLedger, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.incremental_file_load(spark, small, scratch)
    loaded = ingest.incremental_file_load(spark, small, scratch)
    assert loaded.count() == analytics.landing_dedup(spark, small).count()
    assert ingest.incremental_file_load(spark, small, scratch).count() == loaded.count()
