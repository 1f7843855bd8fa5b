"""Lagged correlation between pairs of series, for listed pairs and for all.

A pair's series is the set of times where both symbols have a bar, numbered
in time order; a lag of L rows pairs left[t] with right[t - L].  All lags of
a pair come from one sorted pass: the window partitioned by the pair holds
``lag``/``lead`` columns for every offset, one ``explode`` turns them into
(pair, lag) rows, and the correlation aggregate is keyed by (pair, lag) --
which the pair partitioning already satisfies, so there is no second
shuffle.  Correlation is built from ``covar_pop`` and ``var_pop`` and is
NULL for fewer than two rows or a side without variance.

All pairs of many symbols would be far more rows than the bars have.  So the
symbols are dealt into groups, and a task compares two groups, one time chunk after
the other.  It keeps sums for each pair and lag, and only these leave it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations, groupby
from operator import attrgetter
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols in a group.  Every bar is sent to as many tasks as there are groups.
GROUP = 24
#: A week: 10,080 one-minute bars of a symbol at once.
CHUNK_MS = 7 * 86_400_000


def pair_series(bars: DataFrame, pairs: DataFrame, price: str = "open") -> DataFrame:
    """(pair_id, ts, lp, rp) at the times where both coins of a pair have a
    bar.  ``pairs`` has pair_id, left_coin, right_coin."""
    left = bars.select(F.col("coin").alias("left_coin"), "ts", F.col(price).alias("lp"))
    right = bars.select(F.col("coin").alias("right_coin"), "ts", F.col(price).alias("rp"))
    p = pairs.select("pair_id", "left_coin", "right_coin")
    return p.join(left, on="left_coin").join(right, on=["right_coin", "ts"]).select("pair_id", "ts", "lp", "rp")


def lagged_correlations(series: DataFrame, lags: Sequence[int], key: str = "pair_id") -> DataFrame:
    """(key, lag, rows, corr) for every lag with at least one row of the
    pair's series."""
    w = Window.partitionBy(key).orderBy("ts")
    shifted_cols = []
    for i, L in enumerate(lags):
        if L > 0:
            rp = F.lag("rp", L).over(w)
        elif L < 0:
            rp = F.lead("rp", -L).over(w)
        else:
            rp = F.col("rp")
        shifted_cols.append(rp.alias(f"_r{i}"))
    wide = series.select(key, "lp", *shifted_cols)
    structs = [F.struct(F.lit(int(L)).alias("lag"), F.col(f"_r{i}").alias("rp")) for i, L in enumerate(lags)]
    exploded = wide.select(key, "lp", F.explode(F.array(*structs)).alias("s")).select(
        key, "lp", F.col("s.lag").alias("lag"), F.col("s.rp").alias("rpl")
    )
    both = F.col("lp").isNotNull() & F.col("rpl").isNotNull()
    x = F.when(both, F.col("lp"))
    y = F.when(both, F.col("rpl"))
    agg = exploded.groupBy(key, "lag").agg(
        F.count(x).alias("rows"),
        F.covar_pop(x, y).alias("_c"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    corr = F.when(
        (F.col("rows") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy")),
    )
    return agg.select(key, F.col("lag").cast("int").alias("lag"), "rows", corr.alias("corr"))


def lag_grid(max_lag: int, count: int = 10) -> list[int]:
    """``count`` lags evenly spaced over [-max_lag, max_lag], rounded half
    away from zero."""
    import math

    out = []
    for i in range(count):
        v = -max_lag + i * 2 * max_lag / (count - 1)
        out.append(int(math.copysign(math.floor(abs(v) + 0.5), v)))
    return out


def grouped_series(bars: DataFrame, price: str = "open", size: int = GROUP, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """The series (coin, chunk, times, prices) for every two groups (low, high) in which
    the coin is compared, with its own ``group``.  Groups follow the order of the coins."""
    at = F.floor((F.row_number().over(Window.orderBy("coin")) - 1) / size).cast("int")
    coins = bars.select("coin").distinct().select("coin", at.alias("group"))
    others = coins.select(F.col("group").alias("other")).distinct()
    met = coins.crossJoin(others).select("coin", "group", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"))
    row = F.struct(F.unix_micros("ts").alias("t"), F.col(price).cast("double").alias("p"))
    chunks = bars.groupBy("coin", F.floor(F.unix_millis("ts") / F.lit(chunk_ms)).alias("chunk")).agg(F.array_sort(F.collect_list(row)).alias("s"))
    return chunks.select("coin", "chunk", F.col("s.t").alias("times"), F.col("s.p").alias("prices")).join(met, "coin")


class _PairSums:
    """Count, means and summed products of a pair's prices for each lag, and the last
    rows of the pair, which later rows are still compared with."""

    def __init__(self, lags: Sequence[int]):
        self.lags = lags
        self.last = np.zeros((2, 0))
        self.sums = [(0, 0.0, 0.0, 0.0, 0.0, 0.0)] * len(lags)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        before = self.last.shape[1]
        both = np.hstack([self.last, [left, right]])
        n = both.shape[1]
        gaps = np.isnan(both).any()
        for i, lag in enumerate(self.lags):
            first = max(before, abs(lag))
            if first >= n:
                continue
            now, then = slice(first, n), slice(first - abs(lag), n - abs(lag))
            x, y = (both[0, now], both[1, then]) if lag >= 0 else (both[0, then], both[1, now])
            if gaps:
                known = ~np.isnan(x + y)
                x, y = x[known], y[known]
            if len(x):
                self.sums[i] = _merged(self.sums[i], _moments(x, y))
        self.last = both[:, max(0, n - max(map(abs, self.lags))) :].copy()

    def correlations(self) -> Iterator[tuple[int, int, float | None]]:
        for lag, (n, _, _, xx, yy, xy) in zip(self.lags, self.sums, strict=True):
            if n:
                yield lag, n, xy / np.sqrt(xx) / np.sqrt(yy) if n >= 2 and xx > 0 and yy > 0 else None


def _moments(x: np.ndarray, y: np.ndarray) -> tuple:
    u, v = x - x[0], y - y[0]  # exactly 0 where the price never changes
    a, b = u.mean(), v.mean()
    u -= a
    v -= b
    return len(u), x[0] + a, y[0] + b, u @ u, v @ v, u @ v


def _merged(one: tuple, other: tuple) -> tuple:
    n, share = one[0] + other[0], other[0] / (one[0] + other[0])
    dx, dy, weight = other[1] - one[1], other[2] - one[2], one[0] * share
    return n, one[1] + dx * share, one[2] + dy * share, one[3] + other[3] + dx * dx * weight, one[4] + other[4] + dy * dy * weight, one[5] + other[5] + dx * dy * weight


def _compared(lags: Sequence[int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (low, high), met in groupby(rows, attrgetter("low", "high")):
            pairs: dict[tuple[str, str], _PairSums] = defaultdict(lambda: _PairSums(lags))
            for _, chunk in groupby(met, attrgetter("chunk")):
                series = sorted(chunk, key=attrgetter("coin"))
                times = np.unique(np.concatenate([s.times for s in series]))
                places = [np.searchsorted(times, s.times) for s in series]
                row_of, owner = np.zeros(len(times), np.int64), np.full(len(times), -1)
                for i, j in combinations(range(len(series)), 2):
                    left, right = series[i], series[j]
                    if low != high and left.group == right.group:
                        continue
                    if owner[places[i][0]] != i:  # mark the times of the next left coin
                        owner[:] = -1
                        owner[places[i]], row_of[places[i]] = i, np.arange(len(places[i]))
                    shared = owner[places[j]] == i
                    if shared.any():
                        pairs[left.coin, right.coin].add(left.prices[row_of[places[j][shared]]], right.prices[shared])
            found = [(*pair, *lagged) for pair, sums in pairs.items() for lagged in sums.correlations()]
            yield pd.DataFrame(found, columns=["left_coin", "right_coin", "lag", "rows", "corr"])

    return compare


def all_lagged_correlations(bars: DataFrame, lags: Sequence[int], price: str = "open", size: int = GROUP, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """(left_coin, right_coin, lag, rows, corr) for every two coins, the first before
    the second in code-point order.  ``bars`` has one row per coin and time."""
    series = grouped_series(bars, price, size, chunk_ms).repartition("low", "high").sortWithinPartitions("low", "high", "chunk")
    return series.mapInPandas(_compared(lags), "left_coin string, right_coin string, lag int, rows long, corr double")


def best_lag_edges(corrs: DataFrame, threshold: float = 0.5, pair: Sequence[str] = ("left_coin", "right_coin")) -> DataFrame:
    """Per ``pair``: the lag with the largest correlation (ties to the smaller
    lag) as a leader -> follower edge.  A negative lag means the left coin
    leads."""
    defined = corrs.filter(F.col("corr").isNotNull())
    best = defined.groupBy(*pair).agg(
        F.max(F.struct(F.col("corr"), (-F.col("lag")).alias("neg_lag"))).alias("b")
    )
    best = best.select(*pair, F.col("b.corr").alias("corr"), (-F.col("b.neg_lag")).alias("L"))
    left_leads = F.col("L") < 0
    return best.select(
        F.when(left_leads, F.col("left_coin")).otherwise(F.col("right_coin")).alias("leader"),
        F.when(left_leads, F.col("right_coin")).otherwise(F.col("left_coin")).alias("follower"),
        F.abs(F.col("L")).cast("int").alias("lag"),
        "corr",
        (F.abs(F.col("corr")) > F.lit(threshold)).alias("influential"),
    )
