"""Size of the difference between two arms: Hodges-Lehmann shift and its confidence limits.

The shift is the median of all differences between a value of one arm and one of
the other. The pairs are never formed: percentages have four decimals, so an arm
is a vector of at most 1,000,001 counts, and the pairs up to a given difference
are counted from running sums. A binary search over differences then finds any
rank among them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import RESPONDER

#: Steps of the percentage scale to one percent, and its last step.
STEPS, TOP = 10_000, 1_000_000
#: Standard normal quantile of a two-sided 95% interval.
Z_95 = 1.959964

EFFECT_SCHEMA = "population string, shift_pct double, shift_low_pct double, shift_high_pct double"


def ranked_differences(a: np.ndarray, b: np.ndarray, ranks: list[int]) -> list[int]:
    """The differences of the given ranks (from 1) among all pairs, an ``a`` value less a ``b`` value.

    ``a`` and ``b`` hold a count for every step of the scale.
    """
    pairs = int(a.sum()) * int(b.sum())
    values = np.flatnonzero(a)
    weights = a[values].astype(np.int64 if pairs < 2**62 else np.float64)
    above = np.append(np.cumsum(b[::-1])[::-1], 0)
    found = []
    for rank in ranks:
        low, high = -TOP, TOP
        while low < high:
            middle = (low + high) // 2
            # Pairs with a difference of at most ``middle``: those whose b value is at least a - middle.
            if (weights * above[np.clip(values - middle, 0, TOP + 1)]).sum() >= rank:
                high = middle
            else:
                low = middle + 1
        found.append(low)
    return found


def shift_of(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Median difference and its 95% limits, in percent, for two arms with values."""
    n1, n2 = int(a.sum()), int(b.sum())
    pairs = n1 * n2
    k = max(1, math.floor(pairs / 2 - Z_95 * math.sqrt(pairs * (n1 + n2 + 1) / 12)))
    lower, upper, low, high = ranked_differences(a, b, [(pairs + 1) // 2, pairs // 2 + 1, k, pairs + 1 - k])
    return round((lower + upper) / 2 / STEPS, 5), round(low / STEPS, 5), round(high / STEPS, 5)


def shift_estimates(histogram: DataFrame) -> DataFrame:
    """``population, shift_pct, shift_low_pct, shift_high_pct`` from rows ``population, response_group, percentage, _c``.

    Populations without values in one of the arms have NULLs. A group holds one
    row per distinct value and arm.
    """

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        step = (rows["percentage"] * STEPS).round().astype("int64")
        first = rows["response_group"] == RESPONDER
        a, b = (np.bincount(step[arm], rows["_c"][arm], TOP + 1).astype(np.int64) for arm in (first, ~first))
        shift = shift_of(a, b) if a.any() and b.any() else (None, None, None)
        return pd.DataFrame([(rows["population"].iloc[0], *shift)], columns=["population", "shift_pct", "shift_low_pct", "shift_high_pct"])

    known = histogram.filter(F.col("percentage").isNotNull())
    return known.groupBy("population").applyInPandas(estimate, EFFECT_SCHEMA)
