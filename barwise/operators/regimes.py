"""Return regimes: time splits, exact one-dimensional clustering, elbow
choice, assignment to the nearest centre, forward targets and folds.

Clustering runs per (coin, feature) series of training values through
``applyInPandas``.  In one dimension the optimal k-means partition is a set
of intervals of the sorted values, so it is solved exactly by dynamic
programming over the distinct values (equal values always share a cluster);
the optimal split points are monotone, which allows the divide-and-conquer
evaluation in O(k m log m) for m distinct values.  A group is one coin's
training history for one feature, bounded by the training span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

MAX_K = 10
FEATURES = ("pct_change_1", "pct_change_5", "pct_change_10", "pct_change_60", "pct_change_180")
HORIZONS = (5, 10, 60, 180)


# ---------------------------------------------------------------- splits


def split_bounds(spark, bars: DataFrame, train_weeks: float = 4, test_weeks: float = 1, holdout_weeks: float = 1):
    """(train_start, test_start, holdout_start) counted back from the latest
    bar.  When the table spans less than the three periods, the unit is the
    span divided by their total.  Two scalars are aggregated; nothing else
    leaves the cluster."""
    import datetime as dt

    row = bars.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return None
    week = dt.timedelta(weeks=1)
    total = train_weeks + test_weeks + holdout_weeks
    span = hi - lo
    unit = week if span >= week * total else span / total
    holdout_start = hi - unit * holdout_weeks
    test_start = holdout_start - unit * test_weeks
    train_start = test_start - unit * train_weeks
    return train_start, test_start, holdout_start


def split_column(bounds) -> F.Column:
    train_start, test_start, holdout_start = [F.lit(b).cast("timestamp") for b in bounds]
    ts = F.col("ts")
    return (
        F.when(ts >= holdout_start, F.lit("holdout"))
        .when(ts >= test_start, F.lit("test"))
        .when(ts >= train_start, F.lit("train"))
    )


def with_split(bars: DataFrame, bounds) -> DataFrame:
    """Bars with a ``split`` column; rows before the training start are
    dropped."""
    if bounds is None:
        return bars.withColumn("split", F.lit(None).cast("string")).limit(0)
    return bars.filter(F.col("ts") >= F.lit(bounds[0]).cast("timestamp")).withColumn("split", split_column(bounds))


# ---------------------------------------------------------------- exact 1-D clustering


def _segment_costs(ps, ps1, ps2, starts: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SSE of the weighted segments [start .. end] (inclusive)."""
    w = ps[end + 1] - ps[starts]
    s1 = ps1[end + 1] - ps1[starts]
    s2 = ps2[end + 1] - ps2[starts]
    return np.maximum(s2 - s1 * s1 / w, 0.0)


def optimal_partitions(values: np.ndarray, max_k: int = MAX_K):
    """Exact 1-D k-means over ``values`` for k = 1..max_k.

    Returns (distinct values, weights, sse[k], split table) where the split
    table lets ``segments`` rebuild the optimal partition for any k."""
    vals, counts = np.unique(values, return_counts=True)
    m = len(vals)
    w = counts.astype(float)
    # centre the values so the prefix sums stay well conditioned
    shift = float(np.average(vals, weights=w))
    v = vals - shift
    ps = np.concatenate([[0.0], np.cumsum(w)])
    ps1 = np.concatenate([[0.0], np.cumsum(w * v)])
    ps2 = np.concatenate([[0.0], np.cumsum(w * v * v)])
    kmax = min(max_k, m)
    D = np.full((kmax + 1, m), np.inf)
    A = np.zeros((kmax + 1, m), dtype=np.int64)
    D[1] = np.maximum(ps2[1:] - ps1[1:] * ps1[1:] / ps[1:], 0.0)
    for k in range(2, kmax + 1):
        prev = D[k - 1]
        # ranges of ends, each with the starts that can be best for it; a step settles
        # the middle of every range and halves them all
        lo, hi = first, last = np.array([k - 1]), np.array([m - 1])
        while len(lo):
            mid = (lo + hi) // 2
            size = np.minimum(last, mid) - first + 1
            begin = np.cumsum(size) - size
            starts = np.arange(size.sum()) + np.repeat(first - begin, size)
            cost = prev[starts - 1] + _segment_costs(ps, ps1, ps2, starts, np.repeat(mid, size))
            least = np.minimum.reduceat(cost, begin)
            best = np.minimum.reduceat(np.where(cost == np.repeat(least, size), starts, m), begin)
            D[k, mid], A[k, mid] = least, best
            halves = np.array([np.r_[lo, mid + 1], np.r_[mid - 1, hi], np.r_[first, best], np.r_[best, last]])
            lo, hi, first, last = halves[:, halves[0] <= halves[1]]
    sse = np.zeros(max_k + 1)
    for k in range(1, max_k + 1):
        sse[k] = D[k, m - 1] if k <= kmax else 0.0
    return vals, w, sse, A


def segments(m: int, A: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(start, end) index ranges of the optimal k-partition, ascending."""
    k = min(k, m)
    out = []
    end = m - 1
    for kk in range(k, 1, -1):
        start = int(A[kk, end])
        out.append((start, end))
        end = start - 1
    out.append((0, end))
    return list(reversed(out))


def elbow(sse: np.ndarray, max_k: int = MAX_K) -> int:
    """The k with the largest normalized gain over the straight line from
    k = 1 to k = max_k (smallest k on ties); 2 when the curve is flat or has
    no knee."""
    s1, sn = sse[1], sse[max_k]
    if s1 == sn:
        return 2
    best_k, best_d = 2, None
    for k in range(1, max_k + 1):
        d = (s1 - sse[k]) / (s1 - sn) - (k - 1) / (max_k - 1)
        if best_d is None or d > best_d:
            best_k, best_d = k, d
    if best_d is None or best_d <= 0:
        return 2
    return best_k


REGIME_SCHEMA = StructType(
    [
        StructField("coin", StringType()),
        StructField("feature", StringType()),
        StructField("cluster", IntegerType()),
        StructField("k", IntegerType()),
        StructField("centroid", DoubleType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
        StructField("members", LongType()),
        StructField("sse_1", DoubleType()),
        StructField("sse_k", DoubleType()),
    ]
)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["x"].to_numpy(dtype="float64")
    x = x[np.isfinite(x)]
    if len(x) == 0:
        return pd.DataFrame(columns=[f.name for f in REGIME_SCHEMA.fields])
    vals, w, sse, A = optimal_partitions(x)
    k = elbow(sse)
    rows = []
    for label, (s, e) in enumerate(segments(len(vals), A, k), start=1):
        ww = w[s : e + 1]
        rows.append(
            (
                pdf["coin"].iloc[0],
                pdf["feature"].iloc[0],
                label,
                k,
                float(np.sum(vals[s : e + 1] * ww) / np.sum(ww)),
                float(vals[s]),
                float(vals[e]),
                int(np.sum(ww)),
                float(sse[1]),
                float(sse[k]),
            )
        )
    return pd.DataFrame(rows, columns=[f.name for f in REGIME_SCHEMA.fields])


def long_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """(coin, ts, feature, x) for the non-null values of the feature columns."""
    stacked = df.select(
        "coin",
        "ts",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in features])).alias("s"),
    )
    return stacked.select("coin", "ts", "s.feature", "s.x").filter(F.col("x").isNotNull())


def fit_regimes(train_values: DataFrame) -> DataFrame:
    """Per (coin, feature): the elbow k and the optimal k clusters labelled
    1..k by ascending centre, with each cluster's interval and size."""
    return train_values.select("coin", "feature", "x").groupBy("coin", "feature").applyInPandas(_fit_group, REGIME_SCHEMA)


# ---------------------------------------------------------------- assignment


def midpoint_table(centres: DataFrame, features=FEATURES) -> DataFrame:
    """One row per coin with, for each feature, the sorted midpoints between
    consecutive centres (at most MAX_K - 1 values each)."""
    w = Window.partitionBy("coin", "feature").orderBy("cluster")
    mids = centres.select(
        "coin", "feature", "cluster", ((F.col("centroid") + F.lead("centroid").over(w)) / 2).alias("mid")
    )
    per = mids.groupBy("coin", "feature").agg(
        F.array_sort(F.collect_list("mid")).alias("mids")
    )
    return per.groupBy("coin").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("mids"))).alias("m_" + f) for f in features]
    )


def assign_labels(values: DataFrame, mids: DataFrame, features=FEATURES, kept=()) -> DataFrame:
    """``{feature}_clust`` = 1 + the number of midpoints strictly below the
    value; NULL for a NULL value or a coin/feature without centres.  The columns
    ``kept`` stay."""
    j = values.join(F.broadcast(mids), on="coin", how="left")
    cols = []
    for f in features:
        m = F.col("m_" + f)
        x = F.col(f)
        label = F.when(x.isNotNull() & m.isNotNull(), (F.size(F.filter(m, lambda v: v < x)) + 1).cast("int"))
        cols.append(label.alias(f + "_clust"))
    return j.select("coin", "ts", *kept, *cols)


def forward_targets(labels: DataFrame, horizons=HORIZONS, kept=()) -> DataFrame:
    """target_h = the h-row label of the row h rows ahead in the same coin.  The
    columns ``kept`` stay."""
    w = Window.partitionBy("coin").orderBy("ts")
    return labels.select(
        "coin",
        "ts",
        *kept,
        *[F.lead(f"pct_change_{h}_clust", h).over(w).cast("int").alias(f"target_{h}") for h in horizons],
    )


# ---------------------------------------------------------------- folds


def time_series_folds(labelled: DataFrame, horizons=HORIZONS, folds: int = 3) -> DataFrame:
    """Expanding-window folds per (coin, horizon) over the labelled training
    rows: the last ``folds`` blocks of floor(n / (folds + 1)) rows validate,
    every earlier row trains."""
    stacked = labelled.select(
        "coin",
        "ts",
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"target_{h}").alias("y")) for h in horizons])
        ).alias("s"),
    ).select("coin", "ts", "s.horizon", "s.y").filter(F.col("y").isNotNull())
    w = Window.partitionBy("coin", "horizon").orderBy("ts")
    whole = Window.partitionBy("coin", "horizon")
    d = stacked.select(
        "coin",
        "horizon",
        "ts",
        (F.row_number().over(w) - 1).alias("rn"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.lag("ts").over(w).alias("prev_ts"),
    )
    size = F.floor(F.col("n") / (folds + 1))
    first_valid = F.col("n") - folds * size
    fold = F.when((size > 0) & (F.col("rn") >= first_valid), F.floor((F.col("rn") - first_valid) / size) + 1)
    d = d.withColumn("fold", fold.cast("int")).filter(F.col("fold").isNotNull())
    return d.groupBy("coin", "horizon", "fold").agg(
        F.min("rn").alias("train_rows"),
        F.min_by("prev_ts", "rn").alias("train_last_ts"),
        F.min("ts").alias("valid_first_ts"),
        F.max("ts").alias("valid_last_ts"),
        F.count(F.lit(1)).alias("valid_rows"),
    ).select(
        "coin",
        F.col("horizon").cast("int").alias("horizon"),
        "fold",
        F.col("train_rows").cast("long").alias("train_rows"),
        "train_last_ts",
        "valid_first_ts",
        "valid_last_ts",
        "valid_rows",
    )
