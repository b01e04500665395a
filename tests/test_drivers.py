"""Industry coefficients against plain least squares with a column for every constant."""

import numpy as np
from pyspark.sql import functions as F

from panelmart.operators import curated
from panelmart.operators.drivers import INDUSTRIES, industry_drivers
from panelmart.plans import analytics
from panelmart.spec import INCOME_BANDS


def brute_force(panel, band):
    rows = panel.dropna(subset=[band, *INDUSTRIES])
    states, dates = (np.unique(rows[c], return_inverse=True)[1] for c in ("stateFips", "date"))
    constants = np.hstack([np.eye(states.max() + 1)[states], np.eye(dates.max() + 1)[dates]])
    x, y = rows[list(INDUSTRIES)].to_numpy("float64"), rows[band].to_numpy("float64")
    squares = [((y - m @ np.linalg.lstsq(m, y, rcond=None)[0]) ** 2).sum() for m in (constants, np.hstack([constants, x]))]
    return np.linalg.lstsq(np.hstack([constants, x]), y, rcond=None)[0][-len(INDUSTRIES) :], len(rows), 1 - squares[1] / squares[0]


def test_equals_least_squares_with_all_constants(spark, small):
    panel = curated.curated_panel(analytics.vintage_candidates(spark, small)).where("date between '2021-06-01' and '2021-07-31'").checkpoint()
    got = {(r.series, r.industry): r for r in industry_drivers(panel).collect()}
    assert len(got) == 12
    rows = panel.toPandas()
    for band in INCOME_BANDS:
        coefficients, n, explained = brute_force(rows, band)
        for industry, c in zip(INDUSTRIES, coefficients, strict=True):
            r = got[band, industry]
            assert r.n == n and np.isclose(r.coefficient, c, rtol=1e-5, atol=1e-7) and np.isclose(r.explained, explained, rtol=1e-5)
    # one amount more for a state, and one for a date, changes nothing
    first = F.lit(panel.agg(F.min("date")).first()[0])
    column = INDUSTRIES[0]
    moved = panel.withColumn(column, F.col(column).cast("double") + F.when(F.col("stateFips") == 51, 7).otherwise(0) + F.when(F.col("date") == first, 3).otherwise(0))
    for r in industry_drivers(moved).collect():
        assert np.isclose(r.coefficient, got[r.series, r.industry].coefficient, rtol=1e-6)


def test_undetermined(spark, small):
    panel = curated.curated_panel(analytics.vintage_candidates(spark, small)).where("date between '2021-07-01' and '2021-07-31'")
    twin = panel.withColumn(INDUSTRIES[1], F.col(INDUSTRIES[0])).withColumn("lowIncome", F.lit(None).cast("float"))
    for r in industry_drivers(twin).collect():
        assert r.coefficient is None and r.explained is None and (r.n == 0) == (r.series == "lowIncome")
    assert [r.n for r in industry_drivers(panel.limit(0)).collect()] == [0] * 12
