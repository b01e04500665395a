"""Reading delivered CSV files, either as files or as landed text lines.

`csv_scan_typed` reads files through Spark's CSV source. `parse_lines` and
`validate_lines` read lines that were landed as text (one row per line),
binding fields by position with JVM-side string expressions; the number syntax
is stricter than Spark's CSV parser (no Java float suffixes, no 'Infinity').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.spec import KEY_PARTS, MEASURE_COLUMNS, PANEL_COLUMNS, PANEL_FIELDS, PANEL_SCHEMA

_INT_RE = r"^[+-]?[0-9]+$"
_FLOAT_RE = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
_MISSING = ("", ".", "NA")


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType = PANEL_SCHEMA,
    sep: str = ",",
    header: bool = True,
    strict: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a declared schema, binding columns by position.

    Permissive by default: a bad or missing field becomes NULL, extra fields are
    ignored and the row is kept. With `strict`, a header that does not match the
    schema or a malformed row fails the read.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if strict:
        reader = reader.option("enforceSchema", False).option("mode", "FAILFAST")
    else:
        reader = reader.option("mode", "PERMISSIVE")
    return reader.csv(path)


def _strip_ascii_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def clean_field(c: Column) -> Column:
    """Trim ASCII spaces and tabs and drop enclosing double quotes."""
    t = _strip_ascii_blanks(c)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return _strip_ascii_blanks(F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t))


def parse_int(field: Column) -> Column:
    """INT of an optionally signed digit string within range, else NULL."""
    return F.when(field.rlike(_INT_RE), field.try_cast("int"))


def parse_float(field: Column) -> Column:
    """FLOAT of a signed decimal with optional exponent, or NaN; else NULL."""
    return F.when(field.rlike(_FLOAT_RE), field.try_cast("float"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of landed files: line 1 skipped, final CR removed, empty lines skipped.

    Adds `fields`, the comma-split cleaned fields.
    """
    body = F.regexp_replace(F.col("line"), "\r$", "")
    return (
        lines.where(F.col("line_no") != 1)
        .select("file_id", "line_no", body.alias("_body"))
        .where(F.col("_body") != "")
        .select(
            "file_id",
            "line_no",
            F.transform(F.split(F.col("_body"), ",", -1), clean_field).alias("fields"),
        )
    )


def _typed_columns(fields: Column) -> list[Column]:
    out = []
    for i, (name, dtype) in enumerate(PANEL_FIELDS):
        f = F.get(fields, i)
        parsed = parse_int(f) if isinstance(dtype, T.IntegerType) else parse_float(f)
        out.append(parsed.alias(name))
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Permissive typed rows of landed CSV lines: file_id, line_no and the 12 fields.

    Missing fields are NULL, extra fields ignored, invalid numbers NULL; every
    data line gives one row.
    """
    d = data_lines(lines)
    return d.select(F.col("file_id"), F.col("line_no"), *_typed_columns(F.col("fields")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Each data line with `accepted`, `reason` and its typed fields.

    reason is the first failing check: 'field_count' (not 12 fields), 'bad_key'
    (one of the first four not a valid INT), 'bad_measure' (a measure neither a
    valid FLOAT nor empty, '.' or 'NA'); NULL when accepted.
    """
    d = data_lines(lines)
    fields = F.col("fields")
    key_ok = F.lit(True)
    for i in range(len(KEY_PARTS)):
        key_ok = key_ok & F.coalesce(F.get(fields, i).rlike(_INT_RE) & F.get(fields, i).try_cast("int").isNotNull(), F.lit(False))
    measure_ok = F.lit(True)
    for i in range(len(KEY_PARTS), len(PANEL_COLUMNS)):
        f = F.get(fields, i)
        measure_ok = measure_ok & F.coalesce(f.isin(*_MISSING) | f.rlike(_FLOAT_RE), F.lit(False))
    reason = (
        F.when(F.size(fields) != len(PANEL_COLUMNS), F.lit("field_count"))
        .when(~key_ok, F.lit("bad_key"))
        .when(~measure_ok, F.lit("bad_measure"))
    )
    return d.select(
        "file_id",
        "line_no",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        *_typed_columns(fields),
    )


DECLARED_HEADER: tuple[str, ...] = PANEL_COLUMNS


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: is_header (every field of line 1 is a declared name) and header_ok (exact order).

    A leading byte-order mark, a final CR, surrounding spaces and case are ignored.
    """
    files = lines.select("file_id").distinct()
    first = (
        lines.where(F.col("line_no") == 1)
        .select(
            "file_id",
            F.transform(
                F.split(F.regexp_replace(F.regexp_replace("line", "^﻿", ""), "\r$", ""), ",", -1),
                lambda f: F.lower(F.regexp_replace(f, r"^ +| +$", "")),
            ).alias("h"),
        )
        .dropDuplicates(["file_id"])
    )
    names = F.array(*[F.lit(n) for n in DECLARED_HEADER])
    return files.join(first, "file_id", "left").select(
        "file_id",
        F.coalesce(F.forall("h", lambda x: F.array_contains(names, x)), F.lit(False)).alias("is_header"),
        F.coalesce(F.col("h") == names, F.lit(False)).alias("header_ok"),
    )


__all__ = [
    "DECLARED_HEADER",
    "MEASURE_COLUMNS",
    "clean_field",
    "csv_scan_typed",
    "data_lines",
    "header_check",
    "parse_float",
    "parse_int",
    "parse_lines",
    "validate_lines",
]
