"""Star joins and the as-of join of observations to a dated event timeline.

The State dimension has a proven size (55 literal rows) and is broadcast. The
quarter of the Date dimension is a pure function of the date, so it is computed
in the projection instead of joining the fact to a distinct over itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import calendar_quarter, month_index, normalize_event_label
from panelmart.sources.states import resolve_state


def star_join(fact: DataFrame, states: DataFrame, measures, dates: DataFrame | None = None) -> DataFrame:
    """stateFips, state, stateCode, date, quarter, then the measures; keeps every fact row.

    `states` must be the bounded State dimension (broadcast). When `dates` is
    given, quarter comes from that dimension by a left join; otherwise it is
    derived from the date, which is what the dimension holds.
    """
    dim = F.broadcast(states.select("stateFips", "state", "stateCode"))
    joined = fact.join(dim, "stateFips", "left")
    if dates is not None:
        joined = joined.join(dates.select("date", "quarter"), "date", "left")
        quarter = F.col("quarter")
    else:
        quarter = calendar_quarter("date")
    return joined.select("stateFips", "state", "stateCode", "date", quarter.alias("quarter"), *measures)


def state_series(fact: DataFrame, states: DataFrame, measures, state="Virginia") -> DataFrame:
    """One state's rows of a fact (state by name, postal code or FIPS code) with name, code and quarter.

    The state is resolved to its key first, so the key predicate reaches the scan.
    """
    fips = resolve_state(state)
    return star_join(fact.where(F.col("stateFips") == F.lit(fips)), states, measures)


def normalized_events(state_events: DataFrame) -> DataFrame:
    """Events with a date: statefips (NULL = national), event_date, event label, recorded_at, event_id."""
    return state_events.where(F.col("event_date").isNotNull()).select(
        "statefips", "event_date", normalize_event_label("event_type").alias("event"), "recorded_at", "event_id"
    )


def _event_intervals(events: DataFrame, last_bucket) -> DataFrame:
    """Intervals [event_date, next event_date) per statefips, expanded to the month buckets they cover.

    On one date the event with the greatest (recorded_at, event_id) wins. The
    last interval of a key is open and reaches `last_bucket`, which stands for all months after the last event.
    """
    per_day = events.groupBy("statefips", "event_date").agg(
        F.max(F.struct("recorded_at", "event_id", "event")).alias("e")
    )
    w = Window.partitionBy("statefips").orderBy("event_date")
    iv = per_day.select("statefips", "event_date", "e", F.lead("event_date").over(w).alias("next_date"))
    lo, hi = month_index("event_date"), F.coalesce(month_index(F.date_sub("next_date", 1)), last_bucket)
    buckets = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return iv.select(
        "statefips",
        "event_date",
        "next_date",
        F.struct(F.col("event_date"), F.col("e.recorded_at"), F.col("e.event_id"), F.col("e.event")).alias("ev"),
        F.explode(buckets).alias("_bucket"),
    )


def latest_event_asof(facts: DataFrame, events: DataFrame, key: str = "stateFips") -> DataFrame:
    """Each fact row with event_date and event of the latest applicable event on or before its date.

    Events with a NULL statefips apply to every state. The join is an equi-join on
    (key, month bucket) plus the interval condition, so each fact row meets only
    the few intervals of its own month; the row count of `facts` is kept.
    """
    last_bucket = events.select(F.max(month_index("event_date")) + 1).scalar()
    state_iv = _event_intervals(events.where(F.col("statefips").isNotNull()), last_bucket)
    nat_iv = _event_intervals(events.where(F.col("statefips").isNull()), last_bucket)
    f = facts.withColumn("_bucket", F.least(month_index("date"), last_bucket))

    def in_interval(iv):
        return (F.col("date") >= iv["event_date"]) & (iv["next_date"].isNull() | (F.col("date") < iv["next_date"]))

    s = state_iv.select(F.col("statefips").alias("_sk"), "_bucket", "event_date", "next_date", F.col("ev").alias("_sev"))
    n = nat_iv.select(F.col("_bucket").alias("_nb"), F.col("event_date").alias("_nd"), F.col("next_date").alias("_nn"), F.col("ev").alias("_nev"))
    j = f.join(
        s,
        (f[key] == s["_sk"]) & (f["_bucket"] == s["_bucket"]) & in_interval(s),
        "left",
    ).drop(s["_bucket"]).drop("_sk", "event_date", "next_date")
    j = j.join(
        n,
        (j["_bucket"] == n["_nb"]) & (F.col("date") >= n["_nd"]) & (n["_nn"].isNull() | (F.col("date") < n["_nn"])),
        "left",
    )
    best = F.greatest(F.col("_sev"), F.col("_nev"))
    return j.withColumn("_best", best).drop("_bucket", "_nb", "_nd", "_nn", "_sev", "_nev").withColumn(
        "event_date", F.col("_best.event_date")
    ).withColumn("event", F.col("_best.event")).drop("_best")


def timeline_context(national: DataFrame, events: DataFrame) -> DataFrame:
    """stateFips, date, event_date, event for every current observation."""
    return latest_event_asof(national.select("stateFips", "date"), events).select(
        "stateFips", "date", "event_date", "event"
    )
