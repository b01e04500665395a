"""The event timeline: label cleaning and employment change around events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import is_valid
from panelmart.operators.joins import normalized_events


def event_label_normalize(state_events: DataFrame) -> DataFrame:
    """One row per distinct (statefips, event_date, event): smallest event_id and number of copies."""
    ev = normalized_events(state_events)
    return ev.groupBy("statefips", "event_date", "event").agg(
        F.min("event_id").alias("event_id"), F.count("*").alias("copies")
    )


def event_window_change(events: DataFrame, national: DataFrame, days: int = 14, measure: str = "combinedEmployment") -> DataFrame:
    """Per state event: mean measure over the `days` days before it, over `days` days from it, and the change.

    Each event is expanded to its 2 * `days` calendar days and equi-joined to the
    fact on (state, date), so no range join is needed.
    """
    ev = events.where(F.col("statefips").isNotNull()).select("statefips", "event_date", "event")
    offsets = F.sequence(F.lit(-days), F.lit(days - 1))
    days_df = ev.select("statefips", "event_date", "event", F.explode(offsets).alias("_off")).withColumn(
        "date", F.date_add("event_date", F.col("_off"))
    )
    vals = national.where(is_valid(measure)).select(
        F.col("stateFips").alias("statefips"), "date", F.col(measure).cast("double").alias("_v")
    )
    j = days_df.join(vals, ["statefips", "date"], "left")
    agg = j.groupBy("statefips", "event_date", "event").agg(
        F.avg(F.when(F.col("_off") < 0, F.col("_v"))).alias("before_mean"),
        F.avg(F.when(F.col("_off") >= 0, F.col("_v"))).alias("after_mean"),
    )
    return agg.withColumn("change", F.col("after_mean") - F.col("before_mean"))


def event_matched_effect(events: DataFrame, values: DataFrame, matches: int = 5, days_before: int = 28, days_after: int = 14) -> DataFrame:
    """Per state event: how the state's level moved around it, against the states that had moved most alike before it.

    `events` has statefips, event_date and event; `values` has stateFips, date and `level`, one row for each state and day. The gap to
    another state is compared over the days before and the days from the event on, so a shock that moves all states equally has no effect. A state
    can match with half of the days before and after, and without an event of the same label in that time. Returns statefips, event_date, event,
    matched (ascending) and effect. Rows are bounded by events, days and states.
    """
    key = ["statefips", "event_date", "event"]
    own = events.where(F.col("statefips").isNotNull()).select(*key)
    days = own.withColumn("_off", F.explode(F.sequence(F.lit(-days_before), F.lit(days_after - 1)))).withColumn("date", F.date_add("event_date", F.col("_off")))
    level = values.where(F.col("level").isNotNull()).select("stateFips", "date", F.col("level").cast("double").alias("_level"))
    mine = days.join(level.withColumnsRenamed({"stateFips": "statefips", "_level": "_mine"}), ["statefips", "date"])
    gaps = mine.join(level.withColumnRenamed("stateFips", "_other"), "date").where("_other != statefips").withColumn("_gap", F.col("_mine") - F.col("_level"))
    before, after = F.when(F.col("_off") < 0, F.col("_gap")), F.when(F.col("_off") >= 0, F.col("_gap"))
    pairs = gaps.groupBy(*key, "_other").agg(
        F.count(before).alias("_n_before"), F.count(after).alias("_n_after"), F.stddev_pop(before).alias("_spread"), (F.avg(after) - F.avg(before)).alias("_moved")
    )
    pairs = pairs.where((F.col("_n_before") >= days_before // 2) & (F.col("_n_after") >= days_after // 2))
    # other states with an event of that label on one of those days
    same = days.join(own.select(F.col("statefips").alias("_other"), F.col("event_date").alias("date"), "event"), ["date", "event"])
    pairs = pairs.join(same.select(*key, "_other").distinct(), [*key, "_other"], "left_anti")
    alike = Window.partitionBy(*key).orderBy("_spread", "_other")
    chosen = pairs.withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= matches)
    found = chosen.groupBy(*key).agg(F.array_sort(F.collect_list("_other")).alias("matched"), F.avg("_moved").alias("effect"))
    return own.join(found, key, "left").select(*key, F.coalesce("matched", F.array().cast("array<int>")).alias("matched"), "effect")


def event_type_effect(window_change: DataFrame) -> DataFrame:
    """Per event label: events with a change, mean change and share of negative changes."""
    rows = window_change.where(F.col("change").isNotNull())
    return rows.groupBy("event").agg(
        F.count("*").alias("events"),
        F.avg("change").alias("mean_change"),
        F.avg(F.when(F.col("change") < 0, 1.0).otherwise(0.0)).alias("negative_share"),
    )
