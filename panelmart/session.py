"""Where jobs keep their files: the shared folder the session names in spark.checkpoint.dir.

The library never sets session options; tests and callers do. Each job run gets
a fresh folder below that root, so runs never collide and nothing is removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (spark.checkpoint.dir), required for writing jobs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path below the work root that no earlier run used."""
    return f"{work_root(spark)}/panelmart/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, prefix: str = "panelmart") -> str:
    """Create a fresh catalog database located in a new run folder and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = new_run_dir(spark, name)
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at `path`, or no rows where nothing was written yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark finds data (or a marker) at `path`."""
    try:
        spark.read.format("binaryFile").load(path).limit(1).count()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a job that wrote `path` committed it (Spark leaves a _SUCCESS marker on commit)."""
    return path_exists(spark, f"{path}/_SUCCESS")
