"""Correlation of every pair of states over their common days, without emitting pairs per day.

Values are centered per state, pivoted to one row per date with a column per
dimension state, and each task reduces its dates to the sufficient statistics
of all state pairs (co-occurrence counts, sums, cross products, min and max) with
one matrix product. Those small per-task matrices are then summed by pair.
Work and memory per task are bounded by the 55 x 55 dimension, whatever the
number of days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import is_valid
from panelmart.sources.states import STATE_FIPS

_STATS_SCHEMA = (
    "state_a int, state_b int, n long, sx double, sy double, sxy double, sxx double, syy double, "
    "min_a double, max_a double, min_b double, max_b double"
)
_CHUNK = 256


def _pair_stats(codes: list[int]):
    k = len(codes)
    iu, ju = np.triu_indices(k, 1)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        sxx = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            x = pdf[[str(c) for c in codes]].to_numpy(dtype="float64", na_value=np.nan)
            for start in range(0, len(x), _CHUNK):
                xc = x[start : start + _CHUNK]
                m = ~np.isnan(xc)
                x0 = np.where(m, xc, 0.0)
                mf = m.astype("float64")
                n += mf.T @ mf
                sx += x0.T @ mf
                sxy += x0.T @ x0
                sxx += (x0 * x0).T @ mf
                both = m[:, :, None] & m[:, None, :]
                xa = np.broadcast_to(xc[:, :, None], both.shape)
                lo = np.minimum(lo, np.where(both, xa, np.inf).min(axis=0))
                hi = np.maximum(hi, np.where(both, xa, -np.inf).max(axis=0))
                seen = True
        if not seen:
            return
        keep = n[iu, ju] > 0
        a, b = iu[keep], ju[keep]
        yield pd.DataFrame(
            {
                "state_a": np.asarray(codes)[a].astype("int32"),
                "state_b": np.asarray(codes)[b].astype("int32"),
                "n": n[a, b].astype("int64"),
                "sx": sx[a, b],
                "sy": sx[b, a],
                "sxy": sxy[a, b],
                "sxx": sxx[a, b],
                "syy": sxx[b, a],
                "min_a": lo[a, b],
                "max_a": hi[a, b],
                "min_b": lo[b, a],
                "max_b": hi[b, a],
            }
        )

    return fold


def state_pair_correlation(national: DataFrame, measure: str = "combinedEmployment", min_days: int = 2) -> DataFrame:
    """state_a < state_b with at least `min_days` common dates: n and Pearson correlation.

    corr is NULL when either state is constant over the common dates.
    """
    codes = sorted(STATE_FIPS)
    rows = national.where(is_valid(measure) & F.col("stateFips").isin(*codes)).select(
        "stateFips", "date", F.col(measure).cast("double").alias("v")
    )
    means = rows.groupBy("stateFips").agg(F.avg("v").alias("_mean"))
    centered = rows.join(F.broadcast(means), "stateFips").select("stateFips", "date", (F.col("v") - F.col("_mean")).alias("x"))
    wide = centered.groupBy("date").pivot("stateFips", codes).agg(F.first("x"))
    partial = wide.mapInPandas(_pair_stats(codes), _STATS_SCHEMA)
    tot = partial.groupBy("state_a", "state_b").agg(
        F.sum("n").alias("n"),
        F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"),
        F.sum("sxy").alias("sxy"),
        F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"),
        F.min("min_a").alias("min_a"),
        F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"),
        F.max("max_b").alias("max_b"),
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    va = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vb = n * F.col("syy") - F.col("sy") * F.col("sy")
    constant = (F.col("min_a") == F.col("max_a")) | (F.col("min_b") == F.col("max_b"))
    corr = F.when(~constant & (va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return tot.where(F.col("n") >= min_days).select("state_a", "state_b", "n", corr.alias("corr"))
