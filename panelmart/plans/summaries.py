"""Small summaries of each delivery's values, kept in a table, from which the quartiles of any period follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions import is_valid
from panelmart.operators.vintage import landing_dedup
from panelmart.plans.ingest import landed_files, next_batch
from panelmart.plans.ledger import FileLedger
from panelmart.session import new_run_dir
from panelmart.sources import read_panel_files, read_state_daily
from panelmart.spec import MEASURE_COLUMNS

SKETCH_SIZE = 2000  # a rank is then off by about 0.15 % of the values; a sketch of fewer values holds them all

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("received_on", T.DateType()),
        T.StructField("series", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("lowest", T.FloatType()),
        T.StructField("highest", T.FloatType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)


def summarize_deliveries(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each delivery and measure with any value: how many, the extremes, and a mergeable sketch of their distribution.

    NULL and NaN are left out, and a record that landed twice counts once. Deliveries without an arrival time have no summary.
    """
    rows = landing_dedup(records).select("file_id", *[F.when(is_valid(m), F.col(m)).alias(m) for m in MEASURE_COLUMNS])
    each = [
        F.struct(
            F.count(m).alias("n"), F.min(m).alias("lowest"), F.max(m).alias("highest"), F.kll_sketch_agg_float(m, SKETCH_SIZE).alias("sketch")
        ).alias(m)
        for m in MEASURE_COLUMNS
    ]
    wide = rows.groupBy("file_id").agg(*each)
    long = wide.select("file_id", F.inline(F.array(*[F.struct(F.lit(m).alias("series"), F.col(f"{m}.*")) for m in MEASURE_COLUMNS])))
    arrived = files.where("received_at is not null").select("file_id", F.col("received_at").cast("date").alias("received_on"))
    return long.where("n > 0").join(arrived, "file_id").select(*SUMMARY_SCHEMA.fieldNames())


def period_quartiles(summaries: DataFrame) -> DataFrame:
    """Per calendar month, quarter and year of arrival, and measure: deliveries, values, extremes and quartiles, from summaries alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("received_on", p).alias("period_start")) for p in ("month", "quarter", "year")])
    rows = summaries.select("*", F.inline(periods))
    merged = rows.groupBy("period", "period_start", "series").agg(
        F.count("*").alias("files"),
        F.sum("n").alias("n"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quartiles = [F.kll_sketch_get_quantile_float("sketch", F.lit(q / 100)).alias(f"q{q}") for q in (25, 50, 75)]
    return merged.select("period", "period_start", "series", "files", "n", "lowest", "highest", *quartiles)


def delivery_quantile_store(
    spark: SparkSession, data_dir: str, target_root: str | None = None, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Summarize deliveries not yet in the store, then answer every period from the store."""
    store = FileLedger(spark, target_root or new_run_dir(spark, "delivery-summaries"), SUMMARY_SCHEMA)
    landed, files = read_state_daily(spark, data_dir), read_panel_files(spark, data_dir)
    batches = 0
    while max_batches is None or batches < max_batches:
        batch = next_batch(landed_files(landed, files), store, files_per_batch)
        if batch is None:
            break
        store.append(summarize_deliveries(landed.join(batch, "file_id", "left_semi"), files), batch, store.next_seq())
        batches += 1
    return period_quartiles(store.read())
