"""Loading delivered files incrementally: typed panel rows, the National fact and the keyed current panel.

Files are taken in arrival order in batches; each batch is written and then
committed in a `FileLedger`, so a job may stop anywhere and rerun: committed
files are skipped, uncommitted work is redone, and no row is lost or doubled.
A batch is a distributed set of file ids (by default every pending file, so a
run reads the landed table once); no id list passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.operators import model, pending, vintage
from panelmart.plans.ledger import FileLedger
from panelmart.session import new_run_dir
from panelmart.sources import read_panel_files, read_panel_text, read_state_daily
from panelmart.sources.csvfiles import header_check, validate_lines
from panelmart.spec import INCOME_MEASURES, MEASURE_COLUMNS, NATIONAL, PANEL_COLUMNS, PANEL_FIELDS

NATIONAL_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("stateFips", T.IntegerType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.FloatType()) for m in INCOME_MEASURES],
    ]
)

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("statefips", T.IntegerType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.FloatType()) for m in MEASURE_COLUMNS],
        T.StructField("file_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

TEXT_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()), *[T.StructField(n, t) for n, t in PANEL_FIELDS]]
)


def landed_files(landed: DataFrame, panel_files: DataFrame) -> DataFrame:
    """Files that have landed rows, with their arrival time from the manifest (NULL if it lacks them)."""
    return landed.select("file_id").distinct().join(panel_files.select("file_id", "received_at"), "file_id", "left")


def next_batch(files: DataFrame, ledger: FileLedger, files_per_batch: int | None) -> DataFrame | None:
    """The next uncommitted files in arrival order (all of them when `files_per_batch` is None).

    The batch stays distributed; it is checkpointed so the rows written and the
    commit record name exactly the same files.
    """
    pending = files.join(ledger.committed_files(), "file_id", "left_anti")
    if files_per_batch is not None:
        pending = pending.orderBy("received_at", "file_id").limit(files_per_batch)
    batch = pending.select("file_id").checkpoint()
    return None if batch.isEmpty() else batch


def _one_per_record(rows: DataFrame) -> DataFrame:
    """One row per row_id, found in one shuffle by id.

    Few records land twice, so each task sorts its rows and holds them once; `dropDuplicates` would keep nearly all in two hash tables.
    """
    copies = Window.partitionBy("row_id").orderBy("row_id")
    return rows.repartition("row_id").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    target_root: str | None = None,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load landed files not loaded before into a National table keyed by row_id; return the table.

    Records landed twice count once. The result does not depend on batch sizes,
    stops or restarts.
    """
    target_root = target_root or new_run_dir(spark, "national-incremental")
    ledger = FileLedger(spark, target_root, NATIONAL_ROWS_SCHEMA)
    landed = read_state_daily(spark, data_dir)
    files = landed_files(landed, read_panel_files(spark, data_dir))
    fact = landed.select("row_id", "file_id", *model.fact_columns(NATIONAL))
    batches = 0
    while max_batches is None or batches < max_batches:
        batch = next_batch(files, ledger, files_per_batch)
        if batch is None:
            break
        if files_per_batch is None and ledger.commits().isEmpty():
            rows = fact.where(F.col("file_id").isNotNull())  # a first load takes every file, so there is none to pick out
        else:
            # Read back, the list has a size that Spark knows: a short one is broadcast, and only records of its files are shuffled.
            listed = new_run_dir(spark, "new-files")
            batch.write.parquet(listed)
            rows = fact.join(spark.read.parquet(listed), "file_id", "left_semi")
        ledger.append(_one_per_record(rows), batch, ledger.next_seq())
        batches += 1
        if files_per_batch is None:
            break  # the batch took every pending file
    return ledger.read()


def _current_version(ledger: FileLedger) -> str | None:
    row = ledger.commits().agg(F.max(F.struct("seq", "run_id")).alias("m")).select("m.run_id").take(1)
    return row[0][0] if row and row[0][0] else None


def panel_upsert_merge(
    spark: SparkSession,
    data_dir: str,
    target_root: str | None = None,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Upsert arriving files into a current-panel table keyed by (statefips, date); return the table.

    Each batch is merged with the current version by keeping, per key, the row
    of the newest vintage; an older vintage arriving late never replaces a newer
    one. Every batch writes a new version (the current panel is bounded by
    states x days), and the commit record makes it current.
    """
    target_root = target_root or new_run_dir(spark, "current-panel")
    ledger = FileLedger(spark, target_root, CURRENT_SCHEMA)
    files = read_panel_files(spark, data_dir)
    landed = read_state_daily(spark, data_dir)
    batches = 0
    while max_batches is None or batches < max_batches:
        batch = next_batch(landed_files(landed, files), ledger, files_per_batch)
        if batch is None:
            break
        rows = landed.join(batch, "file_id", "left_semi")
        incoming = vintage.vintage_candidates(rows, files)
        version = _current_version(ledger)
        current = (
            spark.read.parquet(f"{ledger.data_path}/run_id={version}") if version else spark.createDataFrame([], CURRENT_SCHEMA)
        )
        both = current.select(*CURRENT_SCHEMA.fieldNames()).unionByName(incoming.select(*CURRENT_SCHEMA.fieldNames()))
        winner = F.max(F.struct(*[F.col(c) for c in vintage.VINTAGE_ORDER], *[F.col(m) for m in MEASURE_COLUMNS]))
        merged = both.groupBy("statefips", "date").agg(winner.alias("w")).select(
            "statefips", "date", *[F.col(f"w.{c}").alias(c) for c in (*MEASURE_COLUMNS, *vintage.VINTAGE_ORDER)]
        )
        ledger.append(merged, batch, ledger.next_seq())
        batches += 1
    version = _current_version(ledger)
    table = spark.read.parquet(f"{ledger.data_path}/run_id={version}") if version else spark.createDataFrame([], CURRENT_SCHEMA)
    return table.select(*vintage.LATEST_COLUMNS)


def loadable_rows(lines: DataFrame) -> DataFrame:
    """The typed rows that loading `lines` would add: accepted lines of files with a good header."""
    good_files = header_check(lines).where("header_ok").select("file_id")
    return validate_lines(lines.join(good_files, "file_id", "left_semi")).where("accepted").select("file_id", "line_no", *PANEL_COLUMNS)


def text_file_ingest(
    spark: SparkSession,
    data_dir: str,
    target_root: str | None = None,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load delivered text files into the typed panel; return the loaded rows.

    A file with a bad header is rejected whole (quarantined by file); from the
    others, lines failing validation go to a line quarantine with their reason
    and accepted lines are appended once. A rerun adds nothing.
    """
    target_root = (target_root or new_run_dir(spark, "text-ingest")).rstrip("/")
    ledger = FileLedger(spark, f"{target_root}/panel", TEXT_ROWS_SCHEMA)
    lines = read_panel_text(spark, data_dir)
    files = lines.select("file_id").distinct().join(read_panel_files(spark, data_dir).select("file_id", "received_at"), "file_id", "left")
    headers = header_check(lines)
    batches = 0
    while max_batches is None or batches < max_batches:
        batch = next_batch(files, ledger, files_per_batch)
        if batch is None:
            break
        verdict = headers.join(batch, "file_id", "left_semi").checkpoint()
        good_files = verdict.where("header_ok").select("file_id")
        bad_files = verdict.where(~F.col("header_ok")).select("file_id", F.lit("bad_header").alias("reason"))
        # Validated once; the quarantine and the panel rows are both written from this copy.
        checked = validate_lines(lines.join(good_files, "file_id", "left_semi")).checkpoint()
        seq = ledger.next_seq()
        bad_files.write.mode("overwrite").parquet(f"{target_root}/rejected_files/seq={seq}")
        checked.where(~F.col("accepted")).select("file_id", "line_no", "reason").write.mode("overwrite").parquet(
            f"{target_root}/rejected_lines/seq={seq}"
        )
        ledger.append(checked.where("accepted").select("file_id", "line_no", *PANEL_COLUMNS), batch, seq)
        batches += 1
    return ledger.read()


def pending_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published figures that loading the delivered text files would add or change; nothing is written."""
    files = read_panel_files(spark, data_dir)
    landed = vintage.vintage_candidates(read_state_daily(spark, data_dir), files)
    coming = vintage.vintage_candidates(loadable_rows(read_panel_text(spark, data_dir)), files)
    return pending.pending_impact(landed, coming)
