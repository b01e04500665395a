"""Jobs that validate or clean, writing what they find and returning it as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.operators import events, quality, vintage
from panelmart.session import new_run_dir
from panelmart.sources import read_panel_files, read_panel_text, read_state_daily, read_state_events
from panelmart.sources.csvfiles import header_check, parse_lines, validate_lines
from panelmart.spec import PANEL_COLUMNS


def csv_scan_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the delivered text files, typed by position; bad or missing fields NULL."""
    return parse_lines(read_panel_text(spark, data_dir))


def csv_scan_strict(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Split data lines into accepted typed rows and a quarantine with reasons; return each line's verdict."""
    out_root = (out_root or new_run_dir(spark, "csv-strict")).rstrip("/")
    # Validated once; accepted rows and the quarantine are both written from this copy.
    checked = validate_lines(read_panel_text(spark, data_dir)).checkpoint()
    checked.where("accepted").select("file_id", "line_no", *PANEL_COLUMNS).write.mode("errorifexists").parquet(f"{out_root}/accepted")
    checked.where(~F.col("accepted")).select("file_id", "line_no", "reason").write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    ok = spark.read.parquet(f"{out_root}/accepted").select("file_id", "line_no", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out_root}/quarantine").select("file_id", "line_no", F.lit(False).alias("accepted"), "reason")
    return ok.unionByName(bad)


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered text file: is line 1 a header, and is it the declared one in order."""
    return header_check(read_panel_text(spark, data_dir))


def range_violation_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write measure values that cannot be fractions of baseline to a quarantine table; return it."""
    out_path = out_path or new_run_dir(spark, "range-quarantine")
    quality.range_violations(read_state_daily(spark, data_dir)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def event_label_normalize(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned event timeline (normalized labels, copies collapsed); return it."""
    out_path = out_path or new_run_dir(spark, "events-clean")
    events.event_label_normalize(read_state_events(spark, data_dir)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def revision_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the version history of published values (one current version per key); return it."""
    out_path = out_path or new_run_dir(spark, "revision-history")
    cand = vintage.vintage_candidates(read_state_daily(spark, data_dir), read_panel_files(spark, data_dir))
    vintage.revision_history(cand).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
