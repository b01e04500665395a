"""Operators against brute force on small inputs the tests build, including odd rows.

All values are made up for the test.
"""

import datetime
import math
import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelmart.operators import correlation, joins, quantiles

D = datetime.date


def _asof_brute(facts, events):
    out = []
    for state, day in facts:
        best = None
        for e_state, e_date, event, recorded, eid in events:
            if e_date is None or e_date > day or (e_state is not None and e_state != state):
                continue
            k = (e_date, recorded, eid)
            if best is None or k > best[0]:
                best = (k, event)
        out.append((state, day, best[0][0] if best else None, best[1] if best else None))
    return sorted(out, key=repr)


events_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.one_of(st.none(), st.dates(D(2020, 1, 1), D(2020, 6, 30))),
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 3),
        st.integers(1, 10_000),
    ),
    max_size=12,
    unique_by=lambda e: e[4],
)
facts_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3]), st.dates(D(2019, 12, 1), D(2020, 8, 31))), min_size=1, max_size=25, unique=True
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_strategy, events=events_strategy)
def test_latest_event_asof_matches_brute_force(spark, facts, events):
    f = spark.createDataFrame(facts, "stateFips int, date date")
    rows = [(s, d, ev, datetime.datetime(2020, 1, 1, r), i) for s, d, ev, r, i in events]
    e = spark.createDataFrame(rows, "statefips int, event_date date, event string, recorded_at timestamp_ntz, event_id long")
    got = joins.latest_event_asof(f, e.where("event_date IS NOT NULL")).select("stateFips", "date", "event_date", "event")
    got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert len(got_rows) == len(facts)
    assert got_rows == _asof_brute(facts, [r for r in rows if r[1] is not None])


def test_state_pair_correlation_matches_numpy(spark):
    rng = random.Random(7)
    rows = []
    days = [D(2021, 1, 1) + datetime.timedelta(days=i) for i in range(40)]
    for d in days:
        for s in (1, 2, 4, 5, 6):
            if rng.random() < 0.8:
                v = 3.0 if s == 6 else rng.uniform(-30, 5) + (d.day if s == 2 else 0)
                rows.append((s, d, float(np.float32(v))))
    rows.append((99, days[0], 1.0))
    rows.append((4, days[1], float("nan")))
    rows = list({(s, d): (s, d, v) for s, d, v in rows}.values())
    df = spark.createDataFrame(rows, "stateFips int, date date, combinedEmployment float")
    got = {(r.state_a, r.state_b): (r.n, r.corr) for r in correlation.state_pair_correlation(df).collect()}
    by = {}
    for s, d, v in rows:
        if s != 99 and not math.isnan(v):
            by.setdefault(s, {})[d] = np.float32(v)
    for a in by:
        for b in by:
            if a >= b:
                continue
            common = sorted(set(by[a]) & set(by[b]))
            if len(common) < 2:
                assert (a, b) not in got
                continue
            x = np.array([by[a][d] for d in common], dtype="float64")
            y = np.array([by[b][d] for d in common], dtype="float64")
            n, c = got[(a, b)]
            assert n == len(common)
            if x.std() == 0 or y.std() == 0:
                assert c is None
            else:
                assert math.isclose(c, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9, abs_tol=1e-12)


def test_exact_percentiles_split_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(1, rng.uniform(0, 1000)) for _ in range(5000)] + [(2, float(v)) for v in (5, 1, 3)] + [(3, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(8)
    got = {r.g: r for r in quantiles.exact_percentiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p90": 0.9}).collect()}
    for g in (1, 2, 3):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, p)), rel_tol=1e-12)


def test_previous_in_order_across_slices(spark):
    from pyspark.sql import functions as F

    from panelmart.operators.ordered import previous_in_order

    rng = random.Random(11)
    rows = []
    for i in range(600):
        key = 1 if i < 550 else 2
        slot = rng.randrange(0, 40)
        day = None if rng.random() < 0.05 else D(2021, 1, 1) + datetime.timedelta(days=slot // 4)
        rows.append((key, day, slot % 4 * 1000 + i, rng.choice([None, 1.0, 2.0, float("nan")])))
    df = spark.createDataFrame(rows, "k int, d date, o long, v double")
    order = [F.col("d").asc_nulls_first(), F.col("o").asc()]
    got = {
        (r.k, r.o): (r._has_prev, r.prev_v)
        for r in previous_in_order(df, ["k"], order, ["v"], F.col("d")).collect()
    }
    for key in (1, 2):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or D(1, 1, 1), r[2]))
        for i, r in enumerate(mine):
            has_prev, prev = got[(key, r[2])]
            assert has_prev == (i > 0)
            want = mine[i - 1][3] if i else None
            assert (prev is None and want is None) or (prev == want) or (math.isnan(prev) and math.isnan(want))
    back = {
        (r.k, r.o): r._has_prev
        for r in previous_in_order(
            df, ["k"], [F.col("d").desc_nulls_last(), F.col("o").desc()], ["v"], F.col("d"), descending=True
        ).collect()
    }
    for key in (1, 2):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or D(1, 1, 1), r[2]))
        assert [back[(key, r[2])] for r in mine] == [True] * (len(mine) - 1) + [False]


def test_max_before_matches_brute_force(spark):
    from panelmart.operators.ordered import max_before

    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randrange(0, 60), float(rng.randrange(0, 1000)), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, v double, id int")
    got = {r.id: r.max_before for r in max_before(df, ["k"], "t", "v").collect()}
    for k, t, _, i in rows:
        earlier = [v for k2, t2, v, _ in rows if k2 == k and t2 < t]
        assert got[i] == (max(earlier) if earlier else None)


def test_rank_in_order(spark):
    from pyspark.sql import functions as F

    from panelmart.operators.ordered import rank_in_order

    rng = random.Random(9)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = {r.id: (r._rank, r._count) for r in rank_in_order(df, ["k"], [F.col("t"), F.col("id")]).collect()}
    for key in ("a", "b", None):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(mine, start=1):
            assert got[r[2]] == (pos, len(mine))
