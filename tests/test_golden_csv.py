"""A hand-written panel CSV read with the declared schema and cut into the star model.

Every measure value here is made up for the test.
"""

import datetime

import numpy as np
import pytest

from panelmart.operators import model
from panelmart.sources.csvfiles import csv_scan_typed

GOLDEN = """year,month,day,statefips,emp_combined,emp_combined_inclow,emp_combined_incmiddle,emp_combined_inchigh,emp_combined_ss40,emp_combined_ss60,emp_combined_ss65,emp_combined_ss70
2020,1,14,51,0,0,0,0,0,0,0,0
2020,3,7,51,-.0625,-.125,-.09375,-.03125,-.0625,-.03125,-.125,-.25
2020,3,31,51,-.1875,-.375,-.25,-.125,-.1875,-.125,-.25,-.5
2020,4,1,51,-.25,-.5,-.25,-.0625,-.25,-.125,-.375,-.625
2020,10,15,51,-.0625,-.25,-.125,.03125,-.0625,0,-.125,-.25
2020,2,29,24,-.123,.,,.5,.25,.,,.5
2020,4,1,11,-.25,-.5,-.25,-.125,-.25,-.125,-.25,-.5
2020,4,1,6,-.125,-.25,-.125,0,-.125,0,-.25,-.5
2020,4,1,6,-.125,-.25,-.125,0,-.125,0,-.25,-.5
2020,2,30,24,.5,.5,.5,.5,.25,.25,.25,.25
2020,,5,24,.25,.25,.25,.25,.5,.5,.5,.5
2021,1,1,24,.125
2020,7,4,x,0,0,0,0,0,0,0,0,99
"""

D = datetime.date
EXPECTED_NATIONAL = [
    (51, D(2020, 1, 14), 0, 0, 0, 0),
    (51, D(2020, 3, 7), -6.25, -12.5, -9.375, -3.125),
    (51, D(2020, 3, 31), -18.75, -37.5, -25, -12.5),
    (51, D(2020, 4, 1), -25, -50, -25, -6.25),
    (51, D(2020, 10, 15), -6.25, -25, -12.5, 3.125),
    (24, D(2020, 2, 29), np.float32(-0.123) * np.float32(100), None, None, 50),
    (11, D(2020, 4, 1), -25, -50, -25, -12.5),
    (6, D(2020, 4, 1), -12.5, -25, -12.5, 0),
    (6, D(2020, 4, 1), -12.5, -25, -12.5, 0),
    (24, None, 50, 50, 50, 50),
    (24, None, 25, 25, 25, 25),
    (24, D(2021, 1, 1), 12.5, None, None, None),
    (None, D(2020, 7, 4), 0, 0, 0, 0),
]


@pytest.fixture()
def golden(spark, scratch):
    path = f"{scratch}/panel.csv"
    with open(path, "w") as fh:
        fh.write(GOLDEN)
    return csv_scan_typed(spark, path)


def _as_f32(row):
    return tuple(None if v is None else (np.float32(v) if isinstance(v, float | int | np.floating) and i >= 2 else v) for i, v in enumerate(row))


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_national_fact(spark, golden, ansi, zone):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [tuple(r) for r in model.income_fact(golden).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [f.dataType.simpleString() for f in model.income_fact(golden).schema.fields] == [
        "int", "date", "float", "float", "float", "float"
    ]
    want = sorted((_as_f32(r) for r in EXPECTED_NATIONAL), key=_key)
    assert sorted((_as_f32(r) for r in got), key=_key) == want


def test_sector_fact_and_dimensions(spark, golden):
    sector = model.sector_fact(golden)
    assert sector.columns[0] == "statefips"
    rows = {(r[0], r[1]): r for r in sector.collect() if r[1] is not None and r[0] == 51}
    assert tuple(rows[(51, D(2020, 4, 1))][2:]) == (-25.0, -12.5, -37.5, -62.5)
    dates = model.date_dimension(model.income_fact(golden)).collect()
    assert len(dates) == 9
    assert sum(1 for r in dates if r.date is None and r.quarter is None) == 1
    quarters = {r.date: r.quarter for r in dates if r.date}
    assert quarters[D(2020, 3, 31)] == 1 and quarters[D(2020, 4, 1)] == 2 and quarters[D(2021, 1, 1)] == 1


def test_strict_read_rejects_bad_rows(spark, golden, scratch):
    path = f"{scratch}/panel.csv"
    with pytest.raises(Exception):
        csv_scan_typed(spark, path, strict=True).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_text_helpers(spark, ansi):
    from pyspark.sql import functions as F

    from panelmart.functions import concat_date_parts, parse_date_text

    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [(2020, 3, 5), (2020, 2, 30), (2020, None, 5), (2021, 12, 31)], "y int, m int, d int"
        ).select(concat_date_parts("y", "m", "d").alias("t")).select("t", parse_date_text(F.col("t")).alias("d"))
        got = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [("2020-3-5", D(2020, 3, 5)), ("2020-2-30", None), ("2020-5", None), ("2021-12-31", D(2021, 12, 31))]


def test_star_load_from_csv(spark, golden, scratch):
    from panelmart.plans import publish

    path = f"{scratch}/panel.csv"
    counts = {r.table_name: r.row_count for r in publish.star_schema_load_csv(spark, path).collect()}
    assert counts == {"National": 13, "Sector": 13, "Date": 9, "State": 55}
