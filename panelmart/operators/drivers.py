"""Which industries' movements go with each income band's recovery.

Least squares with one constant for each state and one for each date, so that neither lasting differences between states nor shocks
common to all of them count. The constants of the dates are taken out day by day, where a day has at most one row for each
state of the dimension. What is left of all days adds up to one small matrix of cross products, from which the
constants of the states and the coefficients follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.sources.states import STATE_FIPS
from panelmart.spec import INCOME_BANDS, SECTOR_MEASURES

INDUSTRIES = tuple(SECTOR_MEASURES)
_STATES = len(STATE_FIPS)
_SIDE = _STATES + len(INDUSTRIES) + 1  # the states' constants, the industries, the series
_NO_VARIATION = 1e-12  # mean square, in percentage points, below which a column is constant


def _cross_products() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The step from days to cross products; made here so that workers get its code with the task."""

    def cross_products(days: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cross products within days, summed over a task's days: series, cell and value; one more cell counts the rows."""
        total = {band: np.zeros(_SIDE * _SIDE + 1) for band in INCOME_BANDS}
        for batch in days:
            for flat in batch["rows"]:
                rows = np.asarray(flat, dtype="float64").reshape(-1, 1 + len(INDUSTRIES) + len(INCOME_BANDS))
                for k, band in enumerate(INCOME_BANDS, start=1 + len(INDUSTRIES)):
                    used = rows[:, [0, *range(1, 1 + len(INDUSTRIES)), k]]
                    used = used[~np.isnan(used).any(axis=1)]
                    if len(used):
                        x = np.hstack([np.eye(_STATES)[used[:, 0].astype(int)], used[:, 1:]])
                        x -= x.mean(axis=0)
                        total[band][:-1] += (x.T @ x).ravel()
                        total[band][-1] += len(used)
        for band, cells in total.items():
            at = np.flatnonzero(cells)
            yield pd.DataFrame({"series": band, "cell": at.astype("int32"), "value": cells[at]})

    return cross_products


def _fit() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The step from summed cross products to coefficients."""

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        """Coefficients of one series from its summed cross products."""
        flat = np.zeros(_SIDE * _SIDE + 1)
        flat[cells["cell"]] = cells["value"]
        n, products = int(flat[-1]), flat[:-1].reshape(_SIDE, _SIDE)
        states, mixed, own = products[:_STATES, :_STATES], products[:_STATES, _STATES:], products[_STATES:, _STATES:]
        left = own - mixed.T @ np.linalg.pinv(states, rcond=1e-10, hermitian=True) @ mixed  # without the states' constants
        x, xy, yy = left[:-1, :-1], left[:-1, -1], left[-1, -1]
        size = np.sqrt(np.maximum(np.diag(x), 0))
        coefficients, explained = [None] * len(INDUSTRIES), None
        if n and (size**2 > n * _NO_VARIATION).all() and np.linalg.eigvalsh(x / np.outer(size, size))[0] > 1e-9:
            solved = np.linalg.solve(x / np.outer(size, size), xy / size) / size
            coefficients = [float(c) for c in solved]
            if yy > n * _NO_VARIATION:
                explained = float(solved @ xy / yy)
        table = {"series": cells["series"].iloc[0], "industry": INDUSTRIES, "coefficient": coefficients, "n": n, "explained": explained}
        return pd.DataFrame(table).astype({"coefficient": "float64", "explained": "float64"})

    return fit


def industry_drivers(panel: DataFrame) -> DataFrame:
    """For each income band and industry of the clean panel: coefficient, rows used, and the share explained beyond the constants.

    `panel` has at most one row for each stateFips and date. A row counts for a band where the band and all industries are present.
    coefficient and explained are NULL where the rows don't determine them. There are always twelve rows.
    """
    place = F.array_position(F.array(*map(F.lit, STATE_FIPS)), F.col("stateFips")) - 1
    values = F.array(*[c.cast("double") for c in (place, *map(F.col, (*INDUSTRIES, *INCOME_BANDS)))])
    days = panel.where(F.col("stateFips").isin(*STATE_FIPS)).groupBy("date").agg(F.flatten(F.collect_list(values)).alias("rows"))
    cells = days.select("rows").mapInPandas(_cross_products(), "series string, cell int, value double")
    summed = cells.groupBy("series", "cell").agg(F.sum("value").alias("value"))
    fits = summed.groupBy("series").applyInPandas(_fit(), "series string, industry string, coefficient double, n long, explained double")
    every = panel.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, INCOME_BANDS))).alias("series"))
    every = every.select("series", F.explode(F.array(*map(F.lit, INDUSTRIES))).alias("industry"))
    # a column without values comes back from pandas as NaN
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return every.join(fits, ["series", "industry"], "left").select(
        "series", "industry", number("coefficient"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), number("explained")
    )
