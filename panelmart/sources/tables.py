"""Parquet readers for the landed tables.

Each reader only binds the source; Catalyst prunes columns and pushes filters
into the scan when a query selects from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed panel rows: landing ids, the 12 publisher fields and the landing time."""
    return read_table(spark, data_dir, "state_daily")


def read_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of delivered files with coverage window, publication and arrival times."""
    return read_table(spark, data_dir, "panel_files")


def read_panel_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines (file_id, line_no, line) of files not landed yet."""
    return read_table(spark, data_dir, "panel_text")


def read_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated state and national events."""
    return read_table(spark, data_dir, "state_events")


def read_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual earnings records, with corrections as later reports."""
    return read_table(spark, data_dir, "earnings")
