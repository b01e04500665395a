"""Publishing the star model: staged, create-only, restartable.

The four tables are built from one read of the panel with the declared
12-field schema (persisted for the length of the load), each written in full to
its own staging folder, and registered as named tables only after all four are
staged. Four writes are not one transaction; a rerun with `resume=True` detects
what a stopped run left (complete or partial staging folders, tables already
registered over this load's folders) and finishes the load without writing any
table twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.operators import model
from panelmart.session import is_complete, new_database, new_run_dir
from panelmart.sources import sinks
from panelmart.sources.csvfiles import csv_scan_typed
from panelmart.sources.states import state_dimension
from panelmart.sources.tables import read_table
from panelmart.spec import INCOME_MEASURES, PANEL_SCHEMA, STAR_TABLES


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed panel read with the publisher's declared 12-field schema (every row kept)."""
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{data_dir.rstrip('/')}/state_daily.parquet")


def build_star(spark: SparkSession, panel: DataFrame) -> dict[str, DataFrame]:
    """The four star tables from one panel DataFrame, in load order."""
    national = model.income_fact(panel)
    return {
        "National": national,
        "Sector": model.sector_fact(panel),
        "Date": model.date_dimension(national),
        "State": state_dimension(spark),
    }


def _counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    parts = [
        spark.table(qn).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, qn in names.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_star(
    spark: SparkSession,
    panel: DataFrame,
    database: str,
    stage_root: str,
    resume: bool = False,
) -> DataFrame:
    """Stage and register National, Sector, Date and State in `database`; return row counts read back.

    Create-only: every target is checked before anything is written, and an
    existing table fails the load. With `resume`, a table that already points
    at this load's staging folder counts as published, a complete staging
    folder is registered as it is, and a partial one is rewritten.
    """
    names = {t: sinks.qualified(database, t) for t in STAR_TABLES}
    paths = {t: f"{stage_root.rstrip('/')}/{t}" for t in STAR_TABLES}
    done = set()
    for t in STAR_TABLES:
        loc = sinks.table_location(spark, names[t])
        if loc is None:
            continue
        if resume and loc.rstrip("/").endswith(paths[t].split("://")[-1].rstrip("/")):
            done.add(t)
            continue
        raise sinks.TargetExists(f"target table {names[t]} already exists")
    todo = [t for t in STAR_TABLES if t not in done]
    staged = {t for t in todo if resume and is_complete(spark, paths[t])}
    need = [t for t in todo if t not in staged]
    if need:
        cached = panel.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables = build_star(spark, cached)
            for t in need:
                sinks.stage(tables[t], paths[t], replace=resume)
        finally:
            cached.unpersist()
    for t in todo:
        sinks.register(spark, names[t], paths[t])
    return _counts(spark, names)


def star_schema_load(spark: SparkSession, data_dir: str, database: str | None = None, stage_root: str | None = None) -> DataFrame:
    """The whole load into a database (a fresh one by default): table_name, row_count per table."""
    database = database or new_database(spark)
    stage_root = stage_root or new_run_dir(spark, "star-stage")
    return publish_star(spark, read_panel(spark, data_dir), database, stage_root)


def star_schema_load_csv(
    spark: SparkSession, csv_path: str, database: str | None = None, stage_root: str | None = None, strict: bool = False
) -> DataFrame:
    """The whole load from delivered CSV files (header skipped, fields bound by position to the declared schema)."""
    database = database or new_database(spark)
    stage_root = stage_root or new_run_dir(spark, "star-stage")
    return publish_star(spark, csv_scan_typed(spark, csv_path, strict=strict), database, stage_root)


def staged_bulk_load(spark: SparkSession, data_dir: str, database: str | None = None, stage_root: str | None = None) -> DataFrame:
    """Stage all four tables as folders, then register each folder by name; counts read back."""
    return star_schema_load(spark, data_dir, database, stage_root)


def resume_star_load(spark: SparkSession, data_dir: str, database: str, stage_root: str) -> DataFrame:
    """Finish a star load that stopped midway, on the same database and staging folder."""
    return publish_star(spark, read_panel(spark, data_dir), database, stage_root, resume=True)


def create_only_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write National to a new folder, try again, and report: first_ok, second_refused, rows_after."""
    target = target or new_run_dir(spark, "national-create-only")
    national = model.income_fact(read_table(spark, data_dir, "state_daily"))
    sinks.write_create_only(national, target)
    try:
        sinks.write_create_only(national, target)
        refused = False
    except Exception as err:  # Spark reports an existing path as an analysis error
        if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
            raise
        refused = True
    rows = spark.read.parquet(target).agg(F.count("*").alias("rows_after"))
    return rows.select(F.lit(True).alias("first_ok"), F.lit(refused).alias("second_refused"), "rows_after")


def partitioned_fact_write(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """National written partitioned by observation year, registered by name and read back through it."""
    database = database or new_database(spark)
    path = new_run_dir(spark, "national-by-year")
    national = model.income_fact(read_table(spark, data_dir, "state_daily")).withColumn("year", F.year("date"))
    sinks.write_create_only(national, path, partition_by=["year"])
    name = sinks.qualified(database, "National")
    sinks.register(spark, name, path, partitioned=True)
    return spark.table(name).select("stateFips", "date", *INCOME_MEASURES, F.col("year").cast("int"))


def warehouse_sink(spark: SparkSession, data_dir: str, url: str, properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Publish National to a warehouse table named National over JDBC and read it back."""
    national = model.income_fact(read_table(spark, data_dir, "state_daily"))
    sinks.write_jdbc(national, url, "National", properties, num_partitions)
    back = sinks.read_jdbc(spark, url, "National", properties)
    return back.select(
        F.col("stateFips").cast("int"),
        F.col("date").cast("date"),
        *[F.col(m).cast("float") for m in model.NATIONAL.measures],
    )
