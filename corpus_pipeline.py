"""From raw documents to packed training sequences, in stages that can each be rerun from the one before.

Toxic documents go, one of each group of near copies stays, documents that repeat benchmark passages go, personal data is
masked, and the rest is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.decontamination import find_leaks
from panelmart.llm.near_duplicates import near_duplicate_groups
from panelmart.llm.packing import pack_documents
from panelmart.llm.personal_data import redact
from panelmart.llm.toxicity import drop_toxic, fit_toxicity
from panelmart.session import new_run_dir
from panelmart.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the labelled ones among them."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all without copies; rows that repeat both id and text stay once."""
    dropped = near_duplicate_groups(docs, percent=80).where("not kept").select("doc_id")
    # only rows whose id repeats have their texts compared
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id"))
    again = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["repeated_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    once = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["repeated_id"]), "left_anti")
    return once.unionByName(again).join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).where("size(items) > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and n_chars counted anew."""
    masked = redact(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces placed in sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each stage's result is kept in a new folder of the shared checkpoint folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
