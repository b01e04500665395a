"""An append-only table whose runs become visible only once committed.

Each run writes its rows and the list of input files it consumed to folders of its
own, then one small marker row that commits both. Readers see only committed runs, so a
run stopped at any point leaves nothing visible and its files are simply
retried later; a rerun skips every file already committed. This is the
write-then-publish pattern over plain Parquet folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.session import read_or_empty

_COMMIT_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("seq", T.LongType())])
_FILES_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("run_id", T.StringType())])


class FileLedger:
    """Rows appended by runs under `root`, with the files each committed run consumed."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.data_path = f"{self.root}/data"
        self.files_path = f"{self.root}/files"
        self.commit_path = f"{self.root}/commits"

    def commits(self) -> DataFrame:
        """run_id and seq of every committed run."""
        return read_or_empty(self.spark, self.commit_path, _COMMIT_SCHEMA)

    def committed_files(self) -> DataFrame:
        """file_id of every input file that a committed run consumed."""
        files = read_or_empty(self.spark, self.files_path, _FILES_SCHEMA)
        return files.join(self.commits(), "run_id", "left_semi").select("file_id").distinct()

    def next_seq(self) -> int:
        row = self.commits().agg(F.max("seq")).take(1)
        return int(row[0][0] or 0) + 1

    def read(self) -> DataFrame:
        """Rows of committed runs only."""
        data_schema = T.StructType([*self.schema.fields, T.StructField("run_id", T.StringType())])
        data = read_or_empty(self.spark, self.data_path, data_schema)
        runs = self.commits().select("run_id").distinct()
        return data.join(runs, "run_id", "left_semi").select(*self.schema.fieldNames())

    def append(self, rows: DataFrame, files: DataFrame, seq: int) -> str:
        """Write `rows` as a new run, then commit it with the consumed `files`; returns the run id."""
        run_id = uuid.uuid4().hex[:16]
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.data_path}/run_id={run_id}")
        files.select(F.col("file_id").cast("long")).write.mode("errorifexists").parquet(f"{self.files_path}/run_id={run_id}")
        self._commit(run_id, seq)
        return run_id

    def _commit(self, run_id: str, seq: int) -> None:
        marker = self.spark.range(1).select(F.lit(seq).cast("long").alias("seq"))
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.commit_path}/run_id={run_id}")
