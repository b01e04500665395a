"""The four star tables published together as versions, one for each month in which deliveries arrived.

Every version is written whole to its own folders; then one marker file makes it, and all before it, visible. The published views
look the newest marked version up in each query, so a reader never mixes tables of two versions, and every earlier version
stays readable.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions import calendar_quarter
from panelmart.operators import vintage
from panelmart.operators.asof import at_dates, known_values
from panelmart.plans.ingest import landed_files
from panelmart.session import new_database, new_run_dir, read_or_empty
from panelmart.sources import read_panel_files, read_state_daily, sinks
from panelmart.sources.states import state_dimension
from panelmart.spec import STAR_TABLES

KEYS = {"National": ["stateFips", "date"], "Sector": ["stateFips", "date"], "Date": ["date"], "State": ["stateFips"]}
_MARKS = T.StructType().add("version", "date").add("run", "string")


class StarVersions:
    """Versions of the star below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def published(self) -> DataFrame:
        """version and run (the folder that holds it) of every published version."""
        return read_or_empty(self.spark, f"{self.root}/published", _MARKS)

    def add(self, tables: dict[str, DataFrame], versions: list[datetime.date]) -> None:
        """Write `tables`, whose rows say by `version` where they belong, and publish those versions in one step."""
        run = f"until-{versions[-1]}-{new_run_dir(self.spark, 'run').rsplit('-', 1)[-1]}"
        for name, rows in tables.items():
            rows.repartition("version").write.partitionBy("version").mode("errorifexists").parquet(f"{self.root}/{name}/run={run}")
        marks = self.spark.createDataFrame([(v, run) for v in versions], _MARKS)
        marks.coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def read(self, table: str, version: datetime.date | None = None) -> DataFrame:
        """A star table with its `version`: of one version, or of all that are published."""
        marks = self.published() if version is None else self.published().where(F.col("version") == F.lit(version))
        return self.spark.read.parquet(f"{self.root}/{table}").join(F.broadcast(marks), ["version", "run"], "left_semi").drop("run")

    def publish(self, database: str) -> None:
        """Let queries read the newest version's tables by their names in `database`."""
        for table in STAR_TABLES:
            columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(f"{self.root}/{table}").columns if c not in ("version", "run"))
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW {sinks.qualified(database, table)} AS SELECT {columns} FROM parquet.`{self.root}/{table}`
                WHERE struct(version, run) = (SELECT max(struct(version, run)) FROM parquet.`{self.root}/published`)""")


def changes(versions: StarVersions) -> DataFrame:
    """For each version and table, as read back: rows, rows whose key the version before lacks, and rows whose values it has otherwise."""
    order = {r[0]: i for i, r in enumerate(versions.published().select("version").distinct().orderBy("version").collect())}
    if not order:
        return versions.spark.createDataFrame([], "version date, table_name string, row_count bigint, added_rows bigint, changed_rows bigint")
    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("version")]
    parts = []
    for table, key in KEYS.items():
        rows = versions.read(table)
        values = F.struct(*[c for c in rows.columns if c not in ("version", *key)])
        before = F.lag(F.struct(F.col("_place"), F.col("_values"))).over(Window.partitionBy(*key).orderBy("_place"))
        lined = rows.select("version", *key, place.alias("_place"), values.alias("_values")).withColumn("_before", before)
        had = F.coalesce(F.col("_before._place") == F.col("_place") - 1, F.lit(False))
        counted = lined.groupBy("version").agg(
            F.count("*").alias("row_count"),
            F.count_if(~had).alias("added_rows"),
            F.count_if(had & ~F.col("_values").eqNullSafe(F.col("_before._values"))).alias("changed_rows"),
        )
        parts.append(counted.select("version", F.lit(table).alias("table_name"), "row_count", "added_rows", "changed_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def star_version_publish(
    spark: SparkSession, data_dir: str, target_root: str | None = None, database: str | None = None, max_versions: int | None = None
) -> DataFrame:
    """Publish the star as it was known at the end of each month with deliveries; return what each version added and changed.

    Published versions stay as they are; a run adds those that are missing after the last one (at most `max_versions`).
    """
    store = StarVersions(spark, target_root or new_run_dir(spark, "star-versions"))
    landed, files = read_state_daily(spark, data_dir), read_panel_files(spark, data_dir)
    months = landed_files(landed, files).select(F.last_day(F.col("received_at").cast("date")).alias("v")).where("v is not null").distinct()
    last = store.published().agg(F.max("version")).first()[0]
    due = sorted(r[0] for r in months.collect() if last is None or r[0] > last)[:max_versions]  # bounded by the calendar
    if due:
        known = known_values(vintage.vintage_candidates(landed, files))
        panel = at_dates(known, F.array(*[F.lit(v) for v in due]), "version").checkpoint()
        store.add(
            {
                "National": vintage.current_national(panel, keep=["version"]),
                "Sector": vintage.current_sector(panel, keep=["version"]),
                "Date": panel.select("version", "date").distinct().withColumn("quarter", calendar_quarter("date")),
                "State": state_dimension(spark).withColumn("version", F.explode(F.array(*[F.lit(v) for v in due]))),
            },
            due,
        )
    if not store.published().isEmpty():
        store.publish(database or new_database(spark))
    return changes(store)
