"""The State dimension: a fixed literal list, independent of any input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (name, postal code, FIPS code) of the 50 states and 5 territories, by FIPS code.
# The District of Columbia (11) is deliberately absent.
STATES: tuple[tuple[str, str, int], ...] = (
    ("Alabama", "AL", 1),
    ("Alaska", "AK", 2),
    ("Arizona", "AZ", 4),
    ("Arkansas", "AR", 5),
    ("California", "CA", 6),
    ("Colorado", "CO", 8),
    ("Connecticut", "CT", 9),
    ("Delaware", "DE", 10),
    ("Florida", "FL", 12),
    ("Georgia", "GA", 13),
    ("Hawaii", "HI", 15),
    ("Idaho", "ID", 16),
    ("Illinois", "IL", 17),
    ("Indiana", "IN", 18),
    ("Iowa", "IA", 19),
    ("Kansas", "KS", 20),
    ("Kentucky", "KY", 21),
    ("Louisiana", "LA", 22),
    ("Maine", "ME", 23),
    ("Maryland", "MD", 24),
    ("Massachusetts", "MA", 25),
    ("Michigan", "MI", 26),
    ("Minnesota", "MN", 27),
    ("Mississippi", "MS", 28),
    ("Missouri", "MO", 29),
    ("Montana", "MT", 30),
    ("Nebraska", "NE", 31),
    ("Nevada", "NV", 32),
    ("New Hampshire", "NH", 33),
    ("New Jersey", "NJ", 34),
    ("New Mexico", "NM", 35),
    ("New York", "NY", 36),
    ("North Carolina", "NC", 37),
    ("North Dakota", "ND", 38),
    ("Ohio", "OH", 39),
    ("Oklahoma", "OK", 40),
    ("Oregon", "OR", 41),
    ("Pennsylvania", "PA", 42),
    ("Rhode Island", "RI", 44),
    ("South Carolina", "SC", 45),
    ("South Dakota", "SD", 46),
    ("Tennessee", "TN", 47),
    ("Texas", "TX", 48),
    ("Utah", "UT", 49),
    ("Vermont", "VT", 50),
    ("Virginia", "VA", 51),
    ("Washington", "WA", 53),
    ("West Virginia", "WV", 54),
    ("Wisconsin", "WI", 55),
    ("Wyoming", "WY", 56),
    ("American Samoa", "AS", 60),
    ("Guam", "GU", 66),
    ("Northern Mariana Islands", "MP", 69),
    ("Puerto Rico", "PR", 72),
    ("Virgin Islands", "VI", 78),
)

STATE_FIPS: tuple[int, ...] = tuple(fips for _, _, fips in STATES)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType(), False),
        T.StructField("stateCode", T.StringType(), False),
        T.StructField("stateFips", T.IntegerType(), False),
    ]
)


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def inline_table(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A VALUES relation of literal rows bound to a declared schema.

    Unlike a DataFrame made from a Python list (a scan of an RDD), a VALUES
    relation is a local relation whose size Catalyst knows, so joins broadcast it.
    """
    values = ", ".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f"`{f.name}`" for f in schema.fields)
    table = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def state_dimension(spark: SparkSession) -> DataFrame:
    """The 55-row State dimension: state, stateCode, stateFips, none NULL, each unique."""
    return inline_table(spark, STATES, STATE_SCHEMA)


def resolve_state(state) -> int:
    """FIPS code of a state given by name, postal code or FIPS code (case and spaces ignored).

    Raises ValueError for an unknown name or code.
    """
    if isinstance(state, int):
        if state in STATE_FIPS:
            return state
        raise ValueError(f"unknown state FIPS code: {state}")
    text = str(state).strip()
    if text.isdigit():
        return resolve_state(int(text))
    key = text.lower()
    for name, code, fips in STATES:
        if key in (name.lower(), code.lower()):
            return fips
    raise ValueError(f"unknown state: {state!r}")
