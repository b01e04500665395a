"""Parsing landed CSV lines by position, with hand-made dirty lines (all values made up)."""

import math

from panelmart.sources.csvfiles import header_check, parse_lines, validate_lines

HEADER = "year,month,day,statefips,emp_combined,emp_combined_inclow,emp_combined_incmiddle,emp_combined_inchigh,emp_combined_ss40,emp_combined_ss60,emp_combined_ss65,emp_combined_ss70"

LINES = [
    (1, 1, HEADER + "\r"),
    (1, 2, "2020,3,7,51,-.0625,-.125,-.09375,-.03125,-.0625,-.03125,-.125,-.25"),
    (1, 3, ' 2020 , 3 ,"8", 51 ,"-.5",NA,.,,1e-3,+2.5E+1,NaN,-.25\r'),
    (1, 4, "2020,3,9,VA,−.5, .5,5.,.5,.5,.5,.5,.5"),
    (1, 5, "2020,3,10,51,.5"),
    (1, 6, "2020,3,11,51,.5,.5,.5,.5,.5,.5,.5,.5,99"),
    (1, 7, "\r"),
    (1, 8, "# junk line"),
    (1, 9, "2020,3,12,99999999999,.5,.5,.5,.5,.5,.5,.5,x"),
    (2, 1, "﻿YEAR, MONTH,DAY,STATEFIPS,EMP_COMBINED,EMP_COMBINED_INCLOW,EMP_COMBINED_INCMIDDLE,EMP_COMBINED_INCHIGH,EMP_COMBINED_SS40,EMP_COMBINED_SS60,EMP_COMBINED_SS65,EMP_COMBINED_SS70"),
    (2, 2, "2020,3,7,51,0,0,0,0,0,0,0,0"),
    (3, 1, HEADER.replace("emp_combined_ss60,emp_combined_ss65", "emp_combined_ss65,emp_combined_ss60")),
    (4, 1, "2020,3,7,51,0,0,0,0,0,0,0,0"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_id long, line_no int, line string")


def test_permissive_typing(spark):
    rows = {(r.file_id, r.line_no): r for r in parse_lines(_lines(spark)).collect()}
    assert (1, 1) not in rows and (1, 7) not in rows
    r = rows[(1, 3)]
    assert (r.year, r.month, r.day, r.statefips) == (2020, 3, 8, 51)
    assert r.emp_combined == -0.5 and r.emp_combined_inclow is None and r.emp_combined_incmiddle is None
    assert r.emp_combined_inchigh is None and abs(r.emp_combined_ss40 - 0.001) < 1e-9
    assert r.emp_combined_ss60 == 25.0 and math.isnan(r.emp_combined_ss65)
    r = rows[(1, 4)]
    assert r.statefips is None and r.emp_combined is None and r.emp_combined_inclow is None
    assert r.emp_combined_incmiddle == 5.0
    r = rows[(1, 5)]
    assert r.emp_combined == 0.5 and r.emp_combined_inclow is None
    assert rows[(1, 6)].emp_combined_ss70 == 0.5
    assert rows[(1, 8)].year is None
    assert rows[(1, 9)].statefips is None and rows[(1, 9)].emp_combined_ss70 is None
    assert len(rows) == 8


def test_strict_reasons(spark):
    got = {(r.file_id, r.line_no): (r.accepted, r.reason) for r in validate_lines(_lines(spark)).collect()}
    assert got[(1, 2)] == (True, None)
    assert got[(1, 3)] == (True, None)
    assert got[(1, 4)] == (False, "bad_key")
    assert got[(1, 5)] == (False, "field_count")
    assert got[(1, 6)] == (False, "field_count")
    assert got[(1, 8)] == (False, "field_count")
    assert got[(1, 9)] == (False, "bad_key")


def test_header_check(spark):
    got = {r.file_id: (r.is_header, r.header_ok) for r in header_check(_lines(spark)).collect()}
    assert got == {1: (True, True), 2: (True, True), 3: (True, False), 4: (False, False)}
