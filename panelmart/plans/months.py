"""A table kept up to date month by month: a run rewrites only the months it touches, and one marker makes it visible.

Each run writes whole months to a folder of its own, then a single marker file that names them. Readers take every month from the
newest run that holds it, so they see all of a run or nothing of it, and a stopped run leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions import month_index
from panelmart.plans.ledger import FileLedger
from panelmart.session import read_or_empty

_MARKS = T.StructType().add("run_id", "string").add("seq", "long").add("month", "integer").add("source", "string")
_FILES = T.StructType().add("file_id", "long").add("withdrawn", "boolean").add("run_id", "string")


class MonthLedger(FileLedger):
    """A table with a `date` column below `root`, replaced by months. `schema` is that of its rows."""

    def marks(self) -> DataFrame:
        """run_id, seq, month and source of every month that a committed run wrote."""
        return read_or_empty(self.spark, self.commit_path, _MARKS).where("month is not null")

    def newest(self) -> DataFrame:
        """For each month, the run that holds it now and what that run made it from."""
        last = F.max(F.struct("seq", "run_id", "source")).alias("m")
        return self.marks().groupBy("month").agg(last).select("month", "m.run_id", "m.source")

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some months, whose folders alone are then read."""
        data = read_or_empty(self.spark, self.data_path, T.StructType([*self.schema, _MARKS["run_id"], _MARKS["month"]]))
        newest = self.newest().select("month", "run_id")
        if months is not None:
            data, newest = data.where(F.col("month").isin(months)), newest.where(F.col("month").isin(months))
        return data.join(F.broadcast(newest), ["month", "run_id"], "left_semi").select(*self.schema.fieldNames())

    def withdrawn_files(self) -> DataFrame:
        """file_id of every delivery taken back out of the table."""
        files = read_or_empty(self.spark, self.files_path, _FILES)
        return files.where("withdrawn").join(self.commits(), "run_id", "left_semi").select("file_id").distinct()

    def replace(self, rows: DataFrame, months: list[int], files: DataFrame | None = None, source: dict[int, str] | None = None) -> None:
        """Make `rows` the content of `months`, and record the delivered `files` that went into them, in one step.

        `files` has file_id, and may have withdrawn: true for those taken back out.
        """
        seq, run_id = self.next_seq(), f"run-{uuid.uuid4().hex[:16]}"  # never mistaken for a number
        dated = rows.select(*self.schema.fieldNames(), month_index("date").alias("month"))
        dated.repartition("month").write.partitionBy("month").mode("errorifexists").parquet(f"{self.data_path}/run_id={run_id}")
        if files is not None:
            withdrawn = F.col("withdrawn") if "withdrawn" in files.columns else F.lit(False).alias("withdrawn")
            files.select(F.col("file_id").cast("long"), withdrawn).write.mode("errorifexists").parquet(f"{self.files_path}/run_id={run_id}")
        held = [(seq, m, (source or {}).get(m)) for m in months] or [(seq, None, None)]
        marks = self.spark.createDataFrame(held, "seq bigint, month int, source string")
        marks.coalesce(1).write.mode("errorifexists").parquet(f"{self.commit_path}/run_id={run_id}")

    def publish(self, view: str) -> None:
        """Let queries read the table under the name `view`. Each query sees the newest committed runs."""
        columns = ", ".join(f"d.`{c}`" for c in self.schema.fieldNames())
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS
            SELECT {columns} FROM parquet.`{self.data_path}` d
            LEFT SEMI JOIN (SELECT month, max_by(run_id, seq) AS run_id FROM parquet.`{self.commit_path}` GROUP BY month) m
            ON d.month = m.month AND d.run_id = m.run_id""")


def months_of(spark: SparkSession, dates: DataFrame) -> list[int]:
    """The months that `dates` (a `date` column) touches: as many as the calendar has at most."""
    return sorted(r[0] for r in dates.select(month_index("date")).distinct().collect())
