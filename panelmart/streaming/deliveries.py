"""Deliveries released into the National fact as a whole.

Each micro-batch writes its records, then how many of them belong to which delivery. A delivery is visible once its counts reach what the
publisher announced, so a micro-batch never reads or rewrites what came before it, and the one small file of counts
that completes a delivery makes all of its records visible at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.operators import model
from panelmart.session import is_complete, new_run_dir, read_or_empty
from panelmart.sources import read_panel_files
from panelmart.spec import NATIONAL
from panelmart.streaming.panel import FILES_PER_TRIGGER, LANDED_SCHEMA, first_landings, read_landed_stream

_COUNTS = T.StructType().add("file_id", "long").add("records", "long").add("batch", "long")


def records_by_delivery(records: DataFrame) -> DataFrame:
    """file_id and its number of records, in one partition. Only the finished counts are brought together; coalesce(1) would also do the counting in one task."""
    return records.groupBy("file_id").agg(F.count("*").alias("records")).repartition(1)


def _landed(spark: SparkSession, work_dir: str, manifest: DataFrame) -> tuple[DataFrame, int]:
    """file_id, declared_rows and landed_rows of every delivery so far, and the last micro-batch counted (-1 without one)."""
    counts = read_or_empty(spark, f"{work_dir}/counts", _COUNTS)
    last = counts.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    landed = counts.where(F.col("batch") <= last).groupBy("file_id").agg(F.sum("records").alias("landed_rows"))
    return landed.join(manifest.select("file_id", "declared_rows"), "file_id", "left").select("file_id", "declared_rows", "landed_rows"), last


def released_records(spark: SparkSession, work_dir: str, manifest: DataFrame) -> DataFrame:
    """The National rows of every complete delivery, with row_id and file_id; safe to call while the stream runs."""
    landed, last = _landed(spark, work_dir, manifest)  # before the records are listed: whatever is counted is there
    columns = spark.createDataFrame([], LANDED_SCHEMA).select("row_id", "file_id", *model.fact_columns(NATIONAL)).schema
    records = read_or_empty(spark, f"{work_dir}/records", T.StructType([*columns, T.StructField("batch", T.LongType())]))
    complete = landed.where("landed_rows >= declared_rows").select("file_id")
    return records.where(F.col("batch") <= last).drop("batch").join(complete, "file_id", "left_semi").select(*columns.fieldNames())


def deliveries_held_back(spark: SparkSession, work_dir: str, manifest: DataFrame) -> DataFrame:
    """Deliveries that are not complete, or whose size nobody announced: file_id, declared_rows, landed_rows."""
    return _landed(spark, work_dir, manifest)[0].where("declared_rows is null or landed_rows < declared_rows")


def stream_complete_deliveries(
    spark: SparkSession, landing_dir: str, files_dir: str | None = None, work_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Take in what has landed since the last run and return the records of complete deliveries.

    The deliveries held back are listed in a new folder below `held_back` with each run. Order of arrival, batch sizes, stops and restarts don't
    change the result; records that come after their delivery was released are added to it.
    """
    base = (work_dir or new_run_dir(spark, "stream-deliveries")).rstrip("/")

    def append(batch: DataFrame, batch_id: int) -> None:
        session, records, counts = batch.sparkSession, f"{base}/records/batch={batch_id}", f"{base}/counts/batch={batch_id}"
        if is_complete(session, counts):  # a replay: readers may be using it already
            return
        batch.select("row_id", "file_id", *model.fact_columns(NATIONAL)).write.mode("overwrite").parquet(records)
        records_by_delivery(session.read.parquet(records)).write.mode("overwrite").parquet(counts)

    stream = first_landings(read_landed_stream(spark, landing_dir, files_per_trigger))
    stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    manifest = read_panel_files(spark, files_dir or landing_dir)
    deliveries_held_back(spark, base, manifest).write.parquet(f"{base}/held_back/{uuid.uuid4().hex[:12]}")
    return released_records(spark, base, manifest)
