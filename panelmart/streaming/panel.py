"""Streaming ingestion of landed panel files.

Every job reads the landing folder as a file stream, keeps its progress in a
checkpoint folder and stops when the available files are processed
(`availableNow`), so rerunning on the same checkpoint resumes where it stopped.
Sinks are exactly-once: the Parquet file sink's commit log, or foreachBatch
writes keyed by the micro-batch id (a replayed batch overwrites its own output).
Repeated landings are found by their ids in Spark's state store, so files may land in any order
and earlier output is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.operators import model, vintage
from panelmart.operators.crossstate import in_state_dimension
from panelmart.session import new_run_dir, read_or_empty
from panelmart.sources import read_panel_files
from panelmart.spec import MEASURE_COLUMNS, NATIONAL

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("statefips", T.IntegerType()),
        *[T.StructField(m, T.FloatType()) for m in MEASURE_COLUMNS],
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
LANDED_COLUMNS = LANDED_SCHEMA.fieldNames()
FILES_PER_TRIGGER = 1000

def read_landed_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER, glob: str = "state_daily*.parquet"
) -> DataFrame:
    """Landed panel files in `landing_dir` as a stream, with `_landed`: the landing time as an event time.

    `glob` may match single files and folders of part files alike. A micro-batch takes up to `files_per_trigger` files.
    """
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{landing_dir.rstrip('/')}/{glob}")
    )
    # Zone-less landing time read as UTC: watermarks need an instant, and this keeps it zone-independent.
    return stream.withColumn("_landed", F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("loaded_at"))))


def first_landings(rows: DataFrame) -> DataFrame:
    """A stream of landed records without those that landed before, however long ago.

    Spark's state store keeps the ids seen, so a micro-batch costs the same whatever was written before it, and no record comes too late.
    """
    return rows.dropDuplicates(["row_id"])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return (work_dir or new_run_dir(spark, name)).rstrip("/")


def stream_panel_ingest(spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Ingest landed records into an append-only National fact, once per record across restarts."""
    base = _dirs(spark, "stream-ingest", work_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("row_id", *model.fact_columns(NATIONAL)).write.mode("overwrite").parquet(f"{base}/national/batch={batch_id}")

    records = first_landings(read_landed_stream(spark, landing_dir, files_per_trigger))
    _run(records.writeStream.foreachBatch(append), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/national").drop("batch")


def stream_dedup_rows(spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Landed records with repeats dropped, however late they come; all 16 columns."""
    base = _dirs(spark, "stream-dedup", work_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LANDED_COLUMNS).write.mode("overwrite").parquet(f"{base}/records/batch={batch_id}")

    records = first_landings(read_landed_stream(spark, landing_dir, files_per_trigger))
    _run(records.writeStream.foreachBatch(append), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/records").drop("batch")


def quarantine_reason():
    """First failing check of a landed record, NULL when the record is good."""
    bad_value = F.lit(False)
    for m in MEASURE_COLUMNS:
        bad_value = bad_value | F.coalesce(F.isnan(m) | (F.abs(m) > 1), F.lit(False))
    return (
        F.when(F.col("statefips").isNull(), "no_state")
        .when(~in_state_dimension("statefips"), "unknown_state")
        .when(model.panel_date().isNull(), "bad_date")
        .when(bad_value, "bad_value")
    )


def stream_quarantine(spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Route good records to the fact and bad ones, with a reason, to a quarantine; row_id and reason."""
    base = _dirs(spark, "stream-quarantine", work_dir)
    landed = read_landed_stream(spark, landing_dir, files_per_trigger).withColumn("reason", quarantine_reason())
    # Only a bad record goes on whole; of a good one, just its row of the fact is shuffled and kept for the writes.
    whole = F.when(F.col("reason").isNotNull(), F.struct(*LANDED_COLUMNS)).alias("record")
    rows = landed.select("row_id", *model.fact_columns(NATIONAL), "reason", whole)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read by both writes
        good, bad = batch.where(F.col("reason").isNull()), batch.where(F.col("reason").isNotNull())
        good.drop("reason", "record").write.mode("overwrite").parquet(f"{base}/fact/batch={batch_id}")
        bad.select("record.*", "reason").write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")
        batch.unpersist()

    _run(first_landings(rows).writeStream.foreachBatch(route), f"{base}/_checkpoint")
    good = spark.read.parquet(f"{base}/fact").select("row_id", F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{base}/quarantine").select("row_id", "reason")
    return good.unionByName(bad)


def stream_threshold_alerts(
    spark: SparkSession, landing_dir: str, threshold: float = -0.30, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """One alert per state: the earliest day its low-income value fell below `threshold`, and how many records did."""
    base = _dirs(spark, "stream-alerts", work_dir)
    rows = read_landed_stream(spark, landing_dir, files_per_trigger).select(
        "row_id", "statefips", model.panel_date().alias("date"), "emp_combined_inclow"
    )
    hits = rows.where(
        F.col("statefips").isNotNull()
        & F.col("date").isNotNull()
        & ~F.isnan("emp_combined_inclow")
        & (F.col("emp_combined_inclow") < F.lit(threshold).cast("float"))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("row_id", "statefips", "date").write.mode("overwrite").parquet(f"{base}/hits/batch={batch_id}")

    _run(first_landings(hits).writeStream.foreachBatch(append), f"{base}/_checkpoint")
    found = read_or_empty(spark, f"{base}/hits", T.StructType.fromDDL("statefips int, date date"))
    return found.groupBy("statefips").agg(F.min("date").alias("alert_date"), F.count("*").alias("records"))


def stream_file_progress(spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per delivered file: distinct records, distinct real days and first landing time so far."""
    base = _dirs(spark, "stream-progress", work_dir)
    rows = read_landed_stream(spark, landing_dir, files_per_trigger).select(
        "row_id", "file_id", model.panel_date().alias("date"), "loaded_at"
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/records/batch={batch_id}")

    _run(first_landings(rows).writeStream.foreachBatch(append), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/records").groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("date").alias("days"),
        F.min("loaded_at").alias("first_loaded"),
    )


def stream_windowed_arrivals(
    spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER, lateness: str = "2 hours", window: str = "1 hour"
) -> DataFrame:
    """Records per hour of landing time; records later than the watermark are dropped.

    Append mode: an hour is written once the watermark has passed its end.
    """
    base = _dirs(spark, "stream-arrivals", work_dir)
    rows = read_landed_stream(spark, landing_dir, files_per_trigger).withWatermark("_landed", lateness)
    counts = rows.groupBy(F.window("_landed", window).alias("w")).agg(F.count("*").alias("records")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records"
    )
    _run(counts.writeStream.outputMode("append").format("parquet").option("path", f"{base}/arrivals"), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/arrivals")


def stream_latest_value(spark: SparkSession, landing_dir: str, files_dir: str | None = None, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Newest-vintage values per (statefips, date), kept as streaming state and upserted into a table.

    The aggregation state holds the winner per key; each micro-batch emits the
    keys it changed (update mode), which are merged with the newest committed
    version of the target into the next one. The table holds at most a row per state
    and day, so each version is whole; a stop leaves the version before it as it was, and a
    replayed batch writes its own version again.
    """
    base = _dirs(spark, "stream-latest", work_dir)
    target = f"{base}/current"
    files = read_panel_files(spark, files_dir or landing_dir).select("file_id", "published_at", "received_at")
    rows = read_landed_stream(spark, landing_dir, files_per_trigger).select(
        "file_id", "line_no", "statefips", model.panel_date().alias("date"), *MEASURE_COLUMNS
    ).where(F.col("statefips").isNotNull() & F.col("date").isNotNull())
    cand = rows.join(files, "file_id", "left")
    order = [F.col(c) for c in vintage.VINTAGE_ORDER]
    state = cand.groupBy("statefips", "date").agg(F.max(F.struct(*order, *[F.col(m) for m in MEASURE_COLUMNS])).alias("w"))
    columns = ["statefips", "date", *MEASURE_COLUMNS, *vintage.VINTAGE_ORDER]
    flat = state.select("statefips", "date", *[F.col(f"w.{c}").alias(c) for c in columns[2:]])

    def newest(session: SparkSession, before: int | None = None) -> int | None:
        """Number of the newest committed version, of those below `before`."""
        marks = read_or_empty(session, f"{base}/versions", T.StructType([T.StructField("version", T.LongType())]))
        return (marks if before is None else marks.where(F.col("version") < before)).agg(F.max("version")).first()[0]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, batch.select(*columns)
        last = newest(session, batch_id)
        if last is not None:
            rows = rows.unionByName(session.read.parquet(f"{target}/version-{last}").select(*columns))
        winner = F.max(F.struct(*[F.col(c) for c in vintage.VINTAGE_ORDER], *[F.col(m) for m in MEASURE_COLUMNS]))
        merged = rows.groupBy("statefips", "date").agg(winner.alias("w"))
        merged = merged.select("statefips", "date", *[F.col(f"w.{c}").alias(c) for c in columns[2:]])
        merged.write.mode("overwrite").parquet(f"{target}/version-{batch_id}")
        mark = session.range(1).select(F.lit(batch_id).cast("long").alias("version"))
        mark.coalesce(1).write.mode("overwrite").parquet(f"{base}/versions/batch={batch_id}")

    _run(flat.writeStream.outputMode("update").foreachBatch(upsert), f"{base}/_checkpoint")
    return spark.read.parquet(f"{target}/version-{newest(spark)}").select(*vintage.LATEST_COLUMNS)
