"""Regime jobs: time splits, return clusters fitted on training rows, labels,
forward targets, folds and their summaries, and the component store."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import config
from barwise.config import workspace_path
from barwise.operators import learners
from barwise.operators import regimes as rg
from barwise.operators import rolling
from barwise.plans.common import CLEAN_BARS_SQL, PRICES_ONLY, clean_bars
from barwise.sources import components


class RegimeInputs:
    """The clean bars, their split bounds and period changes, derived once
    per job.  Jobs that read the bars many times have their opening prices ``stored``
    in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, base_dir: str, stored: bool = False):
        self.bars = clean_bars(spark, base_dir, PRICES_ONLY)
        if stored:
            self.bars = config.stored(self.bars.select("coin", "ts", "open"), "bars")
        self.bounds = rg.split_bounds(spark, self.bars)
        changes = rolling.period_change_columns(periods=rolling.PERIODS)
        self.changes = self.bars.select("coin", "ts", *[changes[f].alias(f) for f in rg.FEATURES])
        self._stored = stored
        self._fits = None

    def split(self) -> DataFrame:
        return rg.with_split(self.bars.select("coin", "ts"), self.bounds)

    def train_changes(self) -> DataFrame:
        train = self.split().filter(F.col("split") == "train").select("coin", "ts")
        return self.changes.join(train, on=["coin", "ts"])

    def train_values(self) -> DataFrame:
        return rg.long_features(self.train_changes())

    def fits(self) -> DataFrame:
        """The fitted regimes (a small table: at most ten rows per coin and
        feature), computed once per job and kept in memory, or stored like the bars."""
        if self._fits is None:
            fits = rg.fit_regimes(self.train_values())
            self._fits = config.stored(fits, "regimes") if self._stored else fits.persist()
        return self._fits

    def labels(self) -> DataFrame:
        return rg.assign_labels(self.changes, rg.midpoint_table(self.fits()))

    def targets(self) -> DataFrame:
        return rg.forward_targets(self.labels())


def split_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training, test and holdout periods counted back from the latest bar
    (4, 1 and 1 weeks, or sixths of a shorter span), half-open bounds."""
    return RegimeInputs(spark, base_dir).split()


SPLIT_DATASET_SQL = f"""WITH {CLEAN_BARS_SQL},
b AS (SELECT epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi FROM clean),
u AS (SELECT hi, CASE WHEN hi - lo >= 6 * 604800000000 THEN 604800000000.0 ELSE (hi - lo) / 6.0 END AS unit FROM b),
s AS (
  SELECT c.coin, c.ts,
    CASE WHEN epoch_us(c.ts) >= u.hi - u.unit THEN 'holdout'
         WHEN epoch_us(c.ts) >= u.hi - 2 * u.unit THEN 'test'
         WHEN epoch_us(c.ts) >= u.hi - 6 * u.unit THEN 'train' END AS split
  FROM clean c CROSS JOIN u
)
SELECT coin, ts, split FROM s WHERE split IS NOT NULL"""


def elbow_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of return regimes per (coin, feature) at the knee of the exact
    clustering error curve over k = 1..10, on training rows."""
    fits = RegimeInputs(spark, base_dir).fits()
    return fits.filter(F.col("cluster") == 1).select("coin", "feature", "k", "sse_1", "sse_k")


def return_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optimal one-dimensional return regimes per (coin, feature), labelled
    by ascending centre; the centres are also stored as a components
    table."""
    inputs = RegimeInputs(spark, base_dir)
    fits = inputs.fits()
    path = workspace_path(spark, base_dir, "regime_components")
    components.write_components(fits, path)
    return components.read_centres(spark, path).select(
        "coin", "feature", "cluster", "centroid", "lower", "upper", "members"
    )


def outlier_forests(changes: DataFrame, trees: int = 100, rows_a_tree: int = 100) -> DataFrame:
    """An isolation forest per coin as one row per node: coin, tree, node,
    feature (place in the feature order, -1 in a leaf), split, left, right, size.

    A forest looks at ``trees * rows_a_tree`` rows at most, so that many complete
    rows of each coin are drawn by hash and no task holds a whole history."""
    complete = changes.where(~F.exists(F.array(*rg.FEATURES), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    order = Window.partitionBy("coin").orderBy(F.xxhash64("ts"), "ts")
    drawn = complete.withColumn("place", F.row_number().over(order)).where(F.col("place") <= trees * rows_a_tree)

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        nodes = learners.fit_forest(rows[list(rg.FEATURES)].to_numpy(), trees, rows_a_tree)["nodes"]
        grown = pd.DataFrame(nodes, columns=["tree", "node", "feature", "split", "left", "right", "size"])
        return grown.assign(coin=rows["coin"].iloc[0]).astype({c: "int32" for c in grown.columns if c != "split"})

    return drawn.groupBy("coin").applyInPandas(grow, "coin string, tree int, node int, feature int, split double, left int, right int, size int")


def component_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fitted centres, outlier forests and feature order, partitioned
    by coin, to a folder and read the centres back."""
    inputs = RegimeInputs(spark, base_dir)
    path = workspace_path(spark, base_dir, "component_store")
    components.write_components(inputs.fits(), path, feature_order=list(rg.FEATURES), forests=outlier_forests(inputs.train_changes()))
    return components.read_centres(spark, path).select(
        "coin", "feature", "cluster", "k", "centroid", "lower", "upper"
    )


def assign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bar's five returns labelled with the nearest training centre."""
    return RegimeInputs(spark, base_dir).labels()


def forward_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regime of the next h rows' return, for h in 5, 10, 60 and 180."""
    return RegimeInputs(spark, base_dir).targets()


def cluster_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each regime on
    training rows."""
    inputs = RegimeInputs(spark, base_dir)
    train = inputs.split().filter(F.col("split") == "train").select("coin", "ts")
    vals = inputs.changes.join(train, on=["coin", "ts"])
    labels = inputs.labels()
    j = vals.join(labels, on=["coin", "ts"])
    stacked = j.select(
        "coin",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).alias("x"), F.col(f + "_clust").alias("cluster"))
                    for f in rg.FEATURES
                ]
            )
        ).alias("s"),
    ).select("coin", "s.feature", "s.x", "s.cluster").filter(F.col("x").isNotNull() & F.col("cluster").isNotNull())
    return stacked.groupBy("coin", "feature", "cluster").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.percentile("x", 0.25).alias("q25"),
        F.percentile("x", 0.5).alias("q50"),
        F.percentile("x", 0.75).alias("q75"),
        F.max("x").alias("max"),
    )


def return_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles and quartiles of training returns per (coin,
    feature) from a bounded-memory sketch (rank error at most n/accuracy)."""
    inputs = RegimeInputs(spark, base_dir)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = inputs.train_values().groupBy("coin", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", probs, accuracy).alias("q"),
    )
    return agg.select(
        "coin", "feature", "n", *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)]
    )


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, coins, labelled rows and distinct 60-row targets per split."""
    inputs = RegimeInputs(spark, base_dir)
    j = inputs.split().join(inputs.targets().select("coin", "ts", "target_60"), on=["coin", "ts"], how="left")
    return j.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("coin").alias("coins"),
        F.count("target_60").alias("labelled_rows"),
        F.countDistinct("target_60").alias("distinct_targets"),
    )


def time_series_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three expanding-window folds per coin and horizon over labelled
    training rows."""
    inputs = RegimeInputs(spark, base_dir)
    train = inputs.split().filter(F.col("split") == "train").select("coin", "ts")
    labelled = inputs.targets().join(train, on=["coin", "ts"])
    return rg.time_series_folds(labelled)
