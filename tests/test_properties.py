"""Properties of the star model over generated panels, impossible dates and NULLs included."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelmart.operators import joins, model
from panelmart.sources.states import state_dimension
from panelmart.spec import INCOME_MEASURES, PANEL_SCHEMA

measure = st.one_of(st.none(), st.floats(-2, 2, width=32), st.just(float("nan")))
row = st.tuples(
    st.one_of(st.none(), st.integers(1999, 2026)),
    st.one_of(st.none(), st.integers(0, 13)),
    st.one_of(st.none(), st.integers(0, 32)),
    st.one_of(st.none(), st.sampled_from([0, 6, 11, 51, 99])),
    *[measure] * 8,
)


def _real(y, m, d):
    try:
        return datetime.date(y, m, d)
    except (TypeError, ValueError):
        return None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=30))
def test_star_model_properties(spark, rows):
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    national = model.income_fact(panel)
    got = national.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, (r.date for r in got))) == sorted(map(str, (_real(*r[:3]) for r in rows)))
    dates = model.date_dimension(national).collect()
    keys = [r.date for r in dates]
    assert len(keys) == len(set(keys))
    assert set(keys) == {_real(*r[:3]) for r in rows}
    assert all((r.date is None) == (r.quarter is None) for r in dates)
    assert joins.star_join(national, state_dimension(spark), list(INCOME_MEASURES)).count() == len(rows)
    assert model.sector_fact(panel).count() == len(rows)
