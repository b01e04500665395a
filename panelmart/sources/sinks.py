"""Table writers: create-only files, named catalog tables over staged folders, and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TargetExists(RuntimeError):
    """A create-only write found its target already present."""


def qualified(database: str | None, table: str) -> str:
    """A quoted, optionally database-qualified table name (safe for reserved words such as Date)."""
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def write_create_only(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to a new folder; an existing target raises and is left as it was."""
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stage(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a table in full to its own staging folder.

    An existing folder may hold another database's live table, so it is refused; a resumed load may `replace` its own partial attempt.
    """
    df.write.mode("overwrite" if replace else "errorifexists").format("parquet").save(path)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").select("data_type").take(1)
    return rows[0][0] if rows else None


def register(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Register a staged Parquet folder as a named table; partitions are made visible at once."""
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10_000,
    string_type: str = "VARCHAR(256)",
) -> None:
    """Create and fill a warehouse table over JDBC; fails if it exists.

    The table name is quoted so reserved words work; at most `num_partitions`
    connections write in parallel; strings get a VARCHAR type rather than a CLOB.
    """
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    writer = (
        df.write.format("jdbc")
        .mode("errorifexists")
        .option("url", url)
        .option("dbtable", f'"{table}"')
        .option("numPartitions", num_partitions)
        .option("batchsize", batch_size)
    )
    if string_cols:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {string_type}" for c in string_cols))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table back over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f'"{table}"')
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
