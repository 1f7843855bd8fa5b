"""Regime-classifier jobs: outlier flags, prepared rows, model matrix,
cross-validated candidates, metrics, leaderboard, model store and batch
scoring.

Spark deals out the coins, and all candidates of a coin are fitted and judged in one
task, which has the coin's training period of some weeks.  Metrics, rankings and the
leaderboard are Spark aggregates and windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barwise.config import checkpoint_root, shuffles_dropped, stored, table_state, workspace_path
from barwise.operators import iterated_models, linear_models
from barwise.operators import learners as lrn
from barwise.operators import regimes as rg
from barwise.operators.backtest import fixed_share_ledger
from barwise.operators.kernels import dealt_out
from barwise.operators.linear_models import KEY
from barwise.operators.scan import CHUNK_MS
from barwise.operators.series import BARS
from barwise.plans.features import basket_beta_frame
from barwise.plans.leadlag import MAX_LAG, lead_lag_edges
from barwise.plans.recursive import directional_movement_frame, rsi_bollinger_frame
from barwise.plans.regimes import RegimeInputs, outlier_forests
from barwise.sources import components

ANCHORS = ("ORBXUSDT", "KELQUSDT")
ANCHOR_FEATURES = ("pct_change_1", "pct_change_5", "pct_change_10")
#: What a model sees of its coin and of each leader: returns, relative strength, place
#: between the outer bands, beta against all coins and strength of the trend.
SERIES = (*rg.FEATURES, "rsi", "bbp_2", "beta_avg", "adx")
#: So many of a coin's strongest leaders have features of their own.
SLOTS = range(1, 4)
#: A task looks up leaders for so long a time at once: 4 hours.
LED_MS = 4 * 3_600_000
NUMERIC = [*SERIES, *[f"{a.lower()}_{f}" for a in ANCHORS for f in ANCHOR_FEATURES], *[f"leader{i}_{f}" for i in SLOTS for f in SERIES], "leaders_pct_change_1"]
CLUSTERS = [f + "_clust" for f in rg.FEATURES]
FLAGS = ["outlier", *[f"leader{i}_outlier" for i in SLOTS]]
CATEGORICAL = [*CLUSTERS, *FLAGS]
FEATURES = NUMERIC + CATEGORICAL
TARGETS = [f"target_{h}" for h in rg.HORIZONS]
#: Regimes above the first, each of which has a 0/1 column in the model matrix.
REGIMES = range(2, rg.MAX_K + 1)
ENCODED = [*NUMERIC, *[f"{c}_{k}" for c in CLUSTERS for k in REGIMES], *FLAGS]


# ---------------------------------------------------------------- outliers


OUTLIER_SCHEMA = StructType(
    [StructField("coin", StringType()), StructField("ts", TimestampType()), StructField("outlier", IntegerType()),
     StructField("anomaly_score", DoubleType())]
)


def _marked(bars: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
    x = bars[list(rg.FEATURES)].to_numpy(dtype="float64", na_value=np.nan)
    complete = np.isfinite(x).all(axis=1)
    score = np.full(len(bars), np.nan)
    drawn = forest.loc[forest["node"] == 0, "size"]  # rows that each tree was grown from
    if complete.any() and drawn.max() > 1:
        nodes = forest[["tree", "node", "feature", "split", "left", "right", "size"]].to_numpy(dtype=float)
        score[complete] = lrn.forest_scores({"nodes": nodes, "psi": [drawn.max()], "trees": [len(drawn)]}, x[complete])
    flag = pd.array(np.where(score > 0.5, -1, 1), dtype="Int32")
    flag[np.isnan(score)] = pd.NA
    return pd.DataFrame({"coin": bars["coin"], "ts": bars["ts"], "outlier": flag, "anomaly_score": score})


def outlier_marks(changes: DataFrame, forests: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """(coin, ts, outlier, anomaly_score): 1 for an inlier, -1 for an outlier, NULL
    where a return is missing or the coin has no forest.  A task scores one time
    chunk of one coin."""
    rows = changes.select("coin", "ts", *rg.FEATURES, F.floor(F.unix_millis("ts") / F.lit(chunk_ms)).alias("chunk"))
    by = ("coin", "chunk")
    copies = rows.select(*[F.col(c).alias(c) for c in by]).distinct().join(forests, "coin")
    return rows.groupBy(*by).cogroup(copies.groupBy(*by)).applyInPandas(_marked, OUTLIER_SCHEMA)


def outlier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin, isolation-forest flags of every bar (1 inlier, -1 outlier, NULL when incomplete)."""
    inputs = RegimeInputs(spark, base_dir)
    return outlier_marks(inputs.changes, outlier_forests(inputs.train_changes()))


# ---------------------------------------------------------------- prepared rows


def series_values(inputs: RegimeInputs, forests: DataFrame, centres: DataFrame, training: bool = False) -> DataFrame:
    """(coin, ts, split, ``SERIES``, outlier, ``CLUSTERS``, targets) of every bar in the
    three periods, or in the ``training`` period alone, stored in the shared checkpoint
    folder.  Each part is stored before they are joined, so that the shuffle files of one
    part are gone when the next begins."""
    labels = rg.assign_labels(inputs.changes, rg.midpoint_table(centres), kept=rg.FEATURES)
    known = rg.forward_targets(labels, kept=(*rg.FEATURES, *CLUSTERS))
    parts = {
        "strength": rsi_bollinger_frame(inputs.bars).select("coin", "ts", "rsi", "bbp_2"),
        "beta": basket_beta_frame(inputs.bars),
        "trend": directional_movement_frame(inputs.bars).select("coin", "ts", "adx"),
        "outliers": outlier_marks(inputs.changes, forests).select("coin", "ts", "outlier"),
    }
    joined = reduce(lambda a, b: a.join(b, ["coin", "ts"], "left"), [stored(part, name) for name, part in parts.items()], known)
    if training and inputs.bounds:
        joined = joined.where(F.col("ts") < F.lit(inputs.bounds[1]).cast("timestamp"))
    return stored(rg.with_split(joined, inputs.bounds).select("coin", "ts", "split", *SERIES, "outlier", *CLUSTERS, *TARGETS), "values")


def ranked_leaders(inputs: RegimeInputs, max_lag: int = MAX_LAG) -> DataFrame:
    """(coin, leader, place): each coin's influential leaders, the strongest first.
    They are found on training rows only, at lags up to ``max_lag`` rows."""
    train = inputs.split().filter(F.col("split") == "train").select("coin", "ts")
    edges = lead_lag_edges(inputs.bars.join(train, on=["coin", "ts"]), max_lag)
    strongest = Window.partitionBy("follower").orderBy(F.abs("corr").desc(), "leader")
    return edges.filter("influential").select(F.col("follower").alias("coin"), "leader", F.row_number().over(strongest).alias("place"))


def _led(values: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
    """``values`` with what the anchors and each coin's leaders do at the same times."""
    times, at = np.unique(values["ts"], return_inverse=True)
    coins, who = np.unique(values["coin"], return_inverse=True)
    shown = [*SERIES, "outlier"]
    grid = np.full((len(shown), len(coins) + 1, len(times)), np.nan)  # the last coin stands for one without a bar
    grid[:, who, at] = values[shown].to_numpy(dtype=float, na_value=np.nan).T
    out = {}
    place = dict(zip(coins, range(len(coins)), strict=True))
    for anchor in ANCHORS:
        out |= {f"{anchor.lower()}_{f}": grid[shown.index(f), place.get(anchor, len(coins)), at] for f in ANCHOR_FEATURES}
    edges = leaders.assign(coin=leaders["coin"].map(place), leader=leaders["leader"].map(place)).dropna().astype({"coin": int, "leader": int})
    for i in SLOTS:
        slot = np.full(len(coins), len(coins))
        strong = edges[edges["place"] == i]
        slot[strong["coin"]] = strong["leader"]
        out |= {f"leader{i}_{f}": column[slot[who], at] for f, column in zip(shown, grid, strict=True)}
    follows = np.zeros((len(coins), len(coins)))
    follows[edges["coin"], edges["leader"]] = 1
    change = grid[shown.index("pct_change_1"), :-1]
    known = ~np.isnan(change)
    count = (follows @ known)[who, at]
    total = (follows @ np.where(known, change, 0.0))[who, at]
    out["leaders_pct_change_1"] = np.where(count > 0, total / np.maximum(count, 1), np.nan)
    whole = [c for c in values if c in CATEGORICAL or c in TARGETS]
    return pd.concat([values.astype(dict.fromkeys(whole, "Int32")), pd.DataFrame(out, index=values.index).astype({f"leader{i}_outlier": "Int32" for i in SLOTS})], axis=1)


def with_leaders(rows: DataFrame, values: DataFrame, leaders: DataFrame) -> DataFrame:
    """``rows`` with the ``SERIES`` and outlier flag of each coin's strongest leaders at
    the same time, the mean one-row return of all its leaders, and the anchors' returns.
    What a coin has no leader for is 0; a leader without a bar leaves NULL.  ``values``
    has every row of ``rows``; where it is ``rows`` itself, nothing is joined.

    A coin may follow half of all others, so bars are not joined with each leader:
    a task sees all coins for a few hours."""
    names = {f"leader{i}_{f}": i for i in SLOTS for f in (*SERIES, "outlier")} | {"leaders_pct_change_1": 1}
    anchors = [f"{a.lower()}_{f}" for a in ANCHORS for f in ANCHOR_FEATURES]
    own = values if rows is values else values.select("coin", "ts", *SERIES, "outlier")
    schema = StructType([*own.schema, *[StructField(c, IntegerType() if c.endswith("outlier") else DoubleType()) for c in (*names, *anchors)]])
    chunk = F.floor(F.unix_millis("ts") / F.lit(LED_MS)).alias("chunk")
    copies = own.select(chunk).distinct().crossJoin(leaders.select("coin", "leader", "place"))
    seen = own.groupBy(chunk).cogroup(copies.groupBy("chunk")).applyInPandas(_led, schema)
    if rows is not values:
        seen = rows.join(seen.select("coin", "ts", *names, *anchors), ["coin", "ts"], "left")
    joined = seen.join(F.broadcast(leaders.groupBy("coin").agg(F.max("place").alias("_leaders"))), "coin", "left")
    found = F.coalesce("_leaders", F.lit(0))
    return joined.withColumns({name: F.when(found < i, F.lit(0)).otherwise(F.col(name)) for name, i in names.items()}).drop("_leaders")


def prepared_rows(inputs: RegimeInputs, leaders: DataFrame | None = None, forests: DataFrame | None = None, training: bool = False) -> DataFrame:
    """Per (coin, ts): split, the model features (the coin's own, its regimes, the
    anchors' returns, its leaders' features, outlier flags) and the forward regime
    targets, for all three periods or the ``training`` period alone.  Leaders and
    forests are found on training rows unless given."""
    leaders = stored(ranked_leaders(inputs), "leaders") if leaders is None else leaders
    forests = stored(outlier_forests(inputs.train_changes()), "forests") if forests is None else forests
    values = series_values(inputs, forests, inputs.fits(), training)
    return with_leaders(values, values, leaders).select("coin", "ts", "split", *FEATURES, *TARGETS)


def prepare_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every coin as a target: split rows with its features, the anchors' returns,
    its leaders' features, regime labels, outlier flags and targets (all fitted on
    training rows only)."""
    return prepared_rows(RegimeInputs(spark, base_dir, stored=True))


def stored_by_coin(prepared: DataFrame) -> DataFrame:
    """``prepared``, written once with each coin's rows together: what is summed up by
    coin then meets few coins in a task."""
    return stored(prepared.repartition("coin").sortWithinPartitions("coin", "ts"), "prepared")


# ---------------------------------------------------------------- folds and matrix


def labelled_rows(prepared: DataFrame, horizons=rg.HORIZONS) -> DataFrame:
    """(coin, ts, split, features, horizon, y): a row for each known target."""
    targets = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"target_{h}").alias("y")) for h in horizons])
    return prepared.select("coin", "ts", "split", *FEATURES, F.inline(targets)).where(F.col("y").isNotNull())


def fold_bounds(labelled: DataFrame, folds: int = 3, embargo: bool = False) -> DataFrame:
    """Per coin, horizon and fold of labelled rows (coin, ts, horizon): the time where
    training ends (``until``), and the first and last time of the validation block."""
    w = Window.partitionBy("coin", "horizon")
    d = labelled.withColumns({"rn": F.row_number().over(w.orderBy("ts")) - 1, "n": F.count(F.lit(1)).over(w)})
    size = F.floor(F.col("n") / (folds + 1))
    parts = []
    for f in range(1, folds + 1):
        start = F.col("n") - (folds + 1 - f) * size
        times = {"until": F.col("rn") >= start - (F.col("horizon") if embargo else 0), "first": F.col("rn") >= start}
        last = F.max(F.when(F.col("rn") < start + size, F.col("ts"))).alias("last")
        parts.append(F.struct(F.lit(f).alias("fold"), *[F.min(F.when(c, F.col("ts"))).alias(name) for name, c in times.items()], last))
    return d.where(size > 0).groupBy("coin", "horizon").agg(F.array(*parts).alias("f")).select("coin", "horizon", F.inline("f"))


def fold_rows(prepared: DataFrame, horizons=rg.HORIZONS, folds: int = 3, embargo: bool = False) -> DataFrame:
    """Labelled training rows replicated into every fold they take part in,
    with ``role`` train or valid (expanding windows, as in
    ``time_series_folds``).  A label looks ``horizon`` rows ahead: with ``embargo``
    the rows whose labels reach into the validation block don't train.

    Only times are shuffled to find the folds; the features stay where they are."""
    stacked = labelled_rows(prepared.filter(F.col("split") == "train"), horizons)
    bounds = fold_bounds(stacked.select("coin", "ts", "horizon"), folds, embargo)
    role = F.when(F.col("ts") < F.col("until"), F.lit("train")).when(F.col("ts").between(F.col("first"), F.col("last")), F.lit("valid"))
    d = stacked.join(F.broadcast(bounds), ["coin", "horizon"]).withColumn("role", role).where(F.col("role").isNotNull())
    return d.select("coin", "horizon", "fold", "role", "ts", *FEATURES, "y")


def _known(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def training_fills(rows: DataFrame) -> DataFrame:
    """Per coin, horizon and fold what stands in for missing ``FEATURES``: the mean
    of the training rows for numbers, their commonest value (the lowest of equals)
    for categories, 0 where none is known."""
    values = [F.avg(_known(c)) for c in NUMERIC] + [F.mode(_known(c), True) for c in CATEGORICAL]
    return rows.where(F.col("role") == "train").groupBy(*KEY).agg(
        F.array(*[F.coalesce(v, F.lit(0.0)) for v in values]).alias("fills"),
        F.count(F.lit(1)).alias("trained_rows"),
        F.max("ts").alias("trained_until"),
    )


def encoded(fills: Column | None = None) -> Column:
    """The model input in the order of ``ENCODED``: numbers and outlier flags as
    they are, every regime above the first as a 0/1 column.  Without ``fills``
    missing values stay NULL."""
    value = {c: _known(c) if fills is None else F.coalesce(_known(c), fills[i]) for i, c in enumerate(FEATURES)}
    regimes = [(value[c] == k).cast("double") for c in CLUSTERS for k in REGIMES]
    return F.array(*[value[c] for c in NUMERIC], *regimes, *[value[c] for c in FLAGS])


def encoded_rows(rows: DataFrame, fills: DataFrame) -> DataFrame:
    """Model input of every row, with gaps filled from its own fold's training rows."""
    return rows.join(F.broadcast(fills.select(*KEY, "fills")), KEY).select(
        *KEY, "role", "ts", encoded(F.col("fills")).alias("features"), F.col("y").cast("int").alias("y")
    )


def model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input per coin, horizon and fold: features filled from that fold's
    training rows and encoded in the fixed order of ``ENCODED``."""
    rows = fold_rows(stored_by_coin(prepared_rows(RegimeInputs(spark, base_dir, stored=True), training=True)))
    return encoded_rows(rows, training_fills(rows).checkpoint())


# ---------------------------------------------------------------- candidates


PRED_SCHEMA = StructType(
    [
        StructField("model", StringType()), StructField("coin", StringType()), StructField("horizon", IntegerType()),
        StructField("fold", IntegerType()), StructField("ts", TimestampType()), StructField("y", IntegerType()),
        StructField("pred", IntegerType()), StructField("classes", ArrayType(IntegerType())),
        StructField("scores", ArrayType(DoubleType())), StructField("status", StringType()),
    ]
)


def trained(x: np.ndarray, y: np.ndarray, models: tuple[str, ...]) -> Iterator[tuple[str, dict | None, str]]:
    """(model, parameters, status) of each of ``models``, learned from model input ``x``."""
    for fit, ways in ((linear_models.train, linear_models.SOLVE), (iterated_models.train, iterated_models.START)):
        if some := tuple(m for m in models if m in ways):
            yield from fit(x, y.astype(int), some)


def _values(rows: pd.DataFrame) -> np.ndarray:
    x = rows[FEATURES].to_numpy(dtype=float, na_value=np.nan)
    return np.where(np.isfinite(x), x, np.nan)


def input_fills(x: np.ndarray) -> np.ndarray:
    """``training_fills`` of the training rows ``x`` of one coin, horizon and fold."""
    fills = np.zeros(len(FEATURES))
    for i, column in enumerate(x.T):
        known = column[~np.isnan(column)]
        if len(known) and i < len(NUMERIC):
            fills[i] = known.mean()
        elif len(known):
            values, counts = np.unique(known, return_counts=True)
            fills[i] = values[counts.argmax()]
    return fills


def model_input(x: np.ndarray, fills: np.ndarray) -> np.ndarray:
    """``encoded`` for rows ``x`` of ``FEATURES``."""
    x = np.where(np.isnan(x), fills, x)
    numbers, regimes, flags = np.split(x, [len(NUMERIC), len(NUMERIC) + len(CLUSTERS)], axis=1)
    return np.hstack([numbers, (regimes[:, :, None] == np.array(REGIMES)).reshape(len(x), -1), flags])


def by_coin(rows: DataFrame) -> GroupedData:
    return dealt_out(rows, "coin").groupBy("coin")


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the same coin, horizon and fold packed together."""
    for batch in batches:
        out = [(*key, np.stack(rows["features"]).astype(float).tobytes(), rows["ts"].tolist(), rows["y"].to_numpy(dtype=float, na_value=np.nan).tobytes()) for key, rows in batch.groupby(KEY)]
        yield pd.DataFrame(out, columns=[*KEY, "x", "ts", "y"])


def _predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every model's prediction of every row; none where a feature is missing."""
    for block in (block for batch in batches for block in batch.itertuples(index=False)):
        n = len(block.ts)
        x = np.frombuffer(block.x).reshape(n, -1)
        complete = np.flatnonzero(np.isfinite(x).all(axis=1))
        pred, classes, scores = (np.full(n, None, dtype=object) for _ in range(3))
        if block.params is not None and len(complete):
            params = lrn.loads(block.params)
            found, values = lrn.predict(params, block.model, x[complete])
            pred[complete] = found.astype(int)
            known = params["classes"].astype(int).tolist()
            for i, row in zip(complete, values.tolist(), strict=True):
                classes[i], scores[i] = known, row
        each = {"model": block.model, **{k: getattr(block, k) for k in KEY}, "ts": block.ts, "y": pd.array(np.frombuffer(block.y), dtype="Int32")}
        yield pd.DataFrame(each | {"pred": pd.array(pred, dtype="Int32"), "classes": classes, "scores": scores, "status": block.status})


def predictions(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Predictions for rows (coin, horizon, fold, ts, features, y) by every model of
    the same coin, horizon and fold.  The models go to the rows."""
    blocks = rows.select(*KEY, "ts", "features", F.col("y").cast("int").alias("y")).mapInPandas(_packed, "coin string, horizon int, fold int, x binary, ts array<timestamp>, y binary")
    return blocks.join(F.broadcast(fits.select(*KEY, "model", "params", "status")), KEY).mapInPandas(_predicted, PRED_SCHEMA)


GROUP = ["model", "coin", "horizon", "fold"]
JUDGED = "model string, coin string, horizon int, fold int, y array<int>, pred array<int>, classes array<int>, scores array<array<double>>, status string"
COUNTED = "model string, coin string, horizon int, fold int, status string, i int, c int, y int, pred int, n long, wins double"
COUNTED_COLUMNS = [*GROUP, "status", "i", "c", "y", "pred", "n", "wins"]


def judged_folds(rows: pd.DataFrame, models: tuple[str, ...], folds: int, embargo: bool) -> Iterator[tuple]:
    """``JUDGED`` for the training rows of one coin: what each model predicts for the
    validation rows of each horizon and fold."""
    rows = rows.sort_values("ts")
    x = _values(rows)
    for h in rg.HORIZONS:
        y = rows[f"target_{h}"].to_numpy(dtype=float, na_value=np.nan)
        known = np.flatnonzero(~np.isnan(y))
        size = len(known) // (folds + 1)
        for fold in range(1, folds + 1) if size else ():
            start = len(known) - (folds + 1 - fold) * size
            train, valid = known[: max(start - (h if embargo else 0), 0)], known[start : start + size]
            if not len(train):
                continue
            fills = input_fills(x[train])
            unseen = model_input(x[valid], fills)
            for model, params, status in trained(model_input(x[train], fills), y[train], models):
                pred, classes, scores = [None] * size, None, [None] * size
                if params is not None:
                    pred, scores = lrn.predict(params, model, unseen)
                    pred, classes = pred.astype(int), params["classes"].astype(int)
                yield model, rows["coin"].iloc[0], h, fold, y[valid].astype(int), pred, classes, scores, status


def counted(group: tuple, y: np.ndarray, pred: np.ndarray, classes: np.ndarray | None, scores: np.ndarray, status: str) -> Iterator[tuple]:
    """``COUNTED`` for the predictions of one model, coin, horizon and fold: for each
    class c, the i-th, how often each label met each prediction.  A row of the class
    wins against every row of another class with a lower score, and half against one
    with the same."""
    if classes is None:
        yield *group, status, None, None, None, None, len(y), None
        return
    met, which, n = np.unique(np.stack([y, pred]), axis=1, return_inverse=True, return_counts=True)
    for i, c in enumerate(classes):
        score, own = scores[:, i], y == c
        others = np.sort(score[~own])
        wins = np.zeros(len(y))
        wins[own] = (np.searchsorted(others, score[own], "left") + np.searchsorted(others, score[own], "right")) / 2
        for label, guess, rows, won in zip(*met.tolist(), n.tolist(), np.bincount(which.ravel(), wins).tolist(), strict=True):
            yield *group, status, i, int(c), label, guess, rows, won


def _in_training(prepared: DataFrame) -> GroupedData:
    """Each coin's training rows.  The model input is many times as large, so it is
    derived, used and dropped in the task that has the coin's training period."""
    return by_coin(prepared.where(F.col("split") == "train").select("coin", "ts", *FEATURES, *TARGETS))


def judged_rows(prepared: DataFrame, models: tuple[str, ...] = lrn.MODELS, folds: int = 3, embargo: bool = False) -> DataFrame:
    """Predictions of every candidate for the validation rows of the folds that
    ``fold_rows`` describes."""

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        out = [(*found[:7], list(found[7]), found[8]) for found in judged_folds(rows, models, folds, embargo)]
        return pd.DataFrame(out, columns=[*GROUP, "y", "pred", "classes", "scores", "status"])

    found = _in_training(prepared).applyInPandas(judge, JUDGED)
    return found.select(*GROUP, "classes", "status", F.inline(F.arrays_zip("y", "pred", "scores")))


def cross_validated(prepared: DataFrame, models: tuple[str, ...] = lrn.MODELS, folds: int = 3, embargo: bool = False) -> DataFrame:
    """Metrics of every candidate per coin, horizon and fold.  Predictions are counted
    where they are made: with their scores by class they are larger than the bars."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = [line for found in judged_folds(rows, models, folds, embargo) for line in counted(found[:4], *found[4:])]
        return pd.DataFrame(out, columns=COUNTED_COLUMNS)

    return metrics_of_counts(_in_training(prepared).applyInPandas(count, COUNTED))


def _model_cv(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    return cross_validated(prepared_rows(RegimeInputs(spark, base_dir, stored=True), training=True), (model,))


def model_lr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated multinomial logistic regression per coin and horizon."""
    return _model_cv(spark, base_dir, "lr")


def model_lda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated linear discriminant classifier per coin and horizon."""
    return _model_cv(spark, base_dir, "lda")


def model_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated Gaussian naive Bayes per coin and horizon."""
    return _model_cv(spark, base_dir, "nb")


def model_ada(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated boosted decision stumps (SAMME) per coin and horizon."""
    return _model_cv(spark, base_dir, "ada")


def model_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated gradient-boosted trees per coin and horizon."""
    return _model_cv(spark, base_dir, "gbt")


def model_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated ridge classifier per coin and horizon."""
    return _model_cv(spark, base_dir, "ridge")


# ---------------------------------------------------------------- metrics


def fold_metrics(preds: DataFrame) -> DataFrame:
    """``metrics_of_counts`` for predictions (``PRED_SCHEMA``).  A task counts those of
    one model, coin, horizon and fold."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        scores = None if first["classes"] is None else np.stack(rows["scores"])
        return pd.DataFrame(counted(tuple(first[GROUP]), rows["y"].to_numpy(), rows["pred"].to_numpy(), first["classes"], scores, first["status"]), columns=COUNTED_COLUMNS)

    return metrics_of_counts(preds.select(*GROUP, "y", "pred", "classes", "scores", "status").groupBy(*GROUP).applyInPandas(count, COUNTED))


def metrics_of_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, macro one-vs-rest AUC, macro recall, precision and F1,
    Cohen's kappa and confusion counts per (model, coin, horizon, fold), all
    as Spark aggregates; a failed fit keeps its status with NULL metrics.

    Making the predictions takes long, so their counts are stored."""
    counts = stored(counts, "counts")
    g = GROUP + ["c"]
    n, pos, hit = F.col("n"), F.col("y") == F.col("c"), F.col("pred") == F.col("c")
    ok = counts.filter(F.col("status") == "ok")
    once = ok.filter(F.coalesce("i", F.lit(0)) == 0)  # each prediction counts in the first class only
    right = F.col("y") == F.col("pred")
    n_acc = once.groupBy(*GROUP).agg(F.sum("n").alias("rows"), (F.sum(F.when(right, n).when(~right, 0)) / F.sum(F.when(right.isNotNull(), n))).alias("accuracy"))
    # per class: one-vs-rest AUC from ranks, recall, precision
    cls = ok.filter(F.col("c").isNotNull()).groupBy(*g).agg(
        F.sum(F.when(pos, n).otherwise(0)).alias("P"),
        F.sum(F.when(~pos, n).otherwise(0)).alias("N"),
        F.sum("wins").alias("wins"),
        F.sum(F.when(pos & hit, n).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, n).otherwise(0)).alias("pp"),
    )
    cls = cls.withColumns(
        {
            "auc": F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P") * F.col("N"))),
            "recall": F.when(F.col("P") > 0, F.col("tp") / F.col("P")),
            "precision": F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0)),
        }
    )
    cls = cls.withColumn(
        "f1",
        F.when(F.col("recall") + F.col("precision") > 0, 2 * F.col("recall") * F.col("precision") / (F.col("recall") + F.col("precision"))).otherwise(F.lit(0.0)),
    )
    macro = cls.groupBy(*GROUP).agg(
        F.avg("auc").alias("auc"),
        F.avg(F.when(F.col("P") > 0, F.col("recall"))).alias("recall"),
        F.avg(F.when(F.col("P") > 0, F.col("precision"))).alias("precision"),
        F.avg(F.when(F.col("P") > 0, F.col("f1"))).alias("f1"),
        F.sum(F.col("P") * F.col("pp")).alias("_chance"),
    )
    conf = once.groupBy(*GROUP).agg(
        F.array_sort(F.collect_list(F.struct(F.col("y").alias("actual"), F.col("pred").alias("predicted"), n.alias("count")))).alias("confusion")
    )
    m = n_acc.join(macro, on=GROUP).join(conf, on=GROUP)
    pe = F.col("_chance") / (F.col("rows") * F.col("rows"))
    m = m.withColumn("kappa", F.when(pe < 1, (F.col("accuracy") - pe) / (1 - pe))).drop("_chance")
    status = counts.groupBy(*GROUP).agg(F.max("status").alias("status"))
    out = status.join(m, on=GROUP, how="left")
    return out.select(*GROUP, "status", "rows", "accuracy", "auc", "recall", "precision", "f1", "kappa", "confusion")


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Mean fold metrics per (coin, horizon, model) and the rank by AUC
    (1 = best; failed candidates rank last)."""
    lb = metrics.groupBy("coin", "horizon", "model").agg(
        F.count(F.lit(1)).alias("folds"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok_folds"),
        F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("error"),
        *[F.avg(c).alias(c) for c in ("accuracy", "auc", "recall", "precision", "f1", "kappa")],
    )
    lb = lb.withColumn("status", F.when(F.col("ok_folds") == F.col("folds"), F.lit("ok")).otherwise(F.lit("failed")))
    w = Window.partitionBy("coin", "horizon").orderBy(F.col("auc").desc_nulls_last(), F.col("model"))
    return lb.withColumn("rank", F.row_number().over(w))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (model, coin, horizon, fold) metrics of every candidate, with the
    candidate's rank by mean AUC within its coin and horizon, from the
    stored selection run (run first when there is none)."""
    paths = Sweep(spark, base_dir).ensure()
    metrics = spark.read.parquet(paths["metrics"])
    ranks = spark.read.parquet(paths["log"]).select("coin", "horizon", "model", "rank")
    return metrics.join(ranks, on=["coin", "horizon", "model"])


# ---------------------------------------------------------------- sweep, store, score


MODEL_SCHEMA = StructType(
    [
        StructField("coin", StringType()), StructField("horizon", IntegerType()), StructField("model", StringType()),
        StructField("features", ArrayType(StringType())), StructField("fills", ArrayType(DoubleType())),
        StructField("params", StringType()), StructField("trained_rows", LongType()),
        StructField("trained_until", TimestampType()), StructField("status", StringType()),
    ]
)


def final_models(prepared: DataFrame, best: DataFrame) -> DataFrame:
    """Each coin and horizon's best candidate, fitted again on training and test rows."""

    def refit(rows: pd.DataFrame) -> pd.DataFrame:
        x, out = _values(rows), []
        for h in rg.HORIZONS:
            y = rows[f"target_{h}"].to_numpy(dtype=float, na_value=np.nan)
            known = ~np.isnan(y)
            if rows[f"best_{h}"].iloc[0] is None or not known.any():
                continue
            fills = input_fills(x[known])
            for model, params, status in trained(model_input(x[known], fills), y[known], (rows[f"best_{h}"].iloc[0],)):
                out.append((rows["coin"].iloc[0], h, model, ENCODED, fills, params and lrn.dumps(params), known.sum(), rows["ts"][known].max(), status))
        return pd.DataFrame(out, columns=MODEL_SCHEMA.names)

    chosen = best.groupBy("coin").agg(*[F.max(F.when(F.col("horizon") == h, F.col("model"))).alias(f"best_{h}") for h in rg.HORIZONS])
    rows = prepared.where(F.col("split").isin("train", "test")).drop("split").join(F.broadcast(chosen), "coin")
    return by_coin(rows).applyInPandas(refit, MODEL_SCHEMA)


def save_models(models: DataFrame, uri: str) -> None:
    models.repartition("coin").write.mode("overwrite").partitionBy("coin").parquet(uri)


def load_models(spark: SparkSession, uri: str, coins: list[str] | None = None) -> DataFrame:
    if not components.path_exists(spark, uri):
        return spark.createDataFrame([], MODEL_SCHEMA)
    df = spark.read.parquet(uri)
    if coins is not None:
        df = df.filter(F.col("coin").isin(coins))
    return df.select(*[f.name for f in MODEL_SCHEMA.fields])


class Sweep:
    """The whole selection run over one input folder.  Its tables lie in a folder
    named for the state of the bars' files, so that changed bars never meet old
    models."""

    def __init__(self, spark: SparkSession, base_dir: str):
        checkpoint_root(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.version = "models-" + table_state(spark, base_dir, "klines")

    @cached_property
    def inputs(self) -> RegimeInputs:
        return RegimeInputs(self.spark, self.base_dir, stored=True)

    def paths(self) -> dict[str, str]:
        names = {"prepared": "prepared_rows", "metrics": "fold_metrics", "log": "experiment_log", "models": "model_store", "components": "scoring_components", "leaders": "ranked_leaders"}
        return {k: workspace_path(self.spark, self.base_dir, self.version, name) for k, name in names.items()}

    def stored(self) -> dict[str, str] | None:
        """The tables of an earlier complete run over the same bars, if any."""
        paths = self.paths()
        needed = [paths["prepared"], paths["leaders"], paths["metrics"], paths["log"], paths["models"], paths["components"] + "/centres", paths["components"] + "/forests"]
        return paths if all(components.path_exists(self.spark, p + "/_SUCCESS") for p in needed) else None

    def ensure(self) -> dict[str, str]:
        return self.stored() or self.run()

    def run(self, embargo: bool = False) -> dict[str, str]:
        paths = self.paths()

        def kept(df: DataFrame, name: str) -> DataFrame:
            with shuffles_dropped(self.spark):
                df.write.mode("overwrite").parquet(paths[name])
            return self.spark.read.parquet(paths[name])

        leaders = kept(ranked_leaders(self.inputs), "leaders")
        with shuffles_dropped(self.spark):
            components.write_components(self.inputs.fits(), paths["components"], feature_order=ENCODED, forests=outlier_forests(self.inputs.train_changes()))
        prepared = kept(prepared_rows(self.inputs, leaders, components.read_table(self.spark, paths["components"], "forests")).repartition("coin").sortWithinPartitions("coin", "ts"), "prepared")
        log = kept(leaderboard(kept(cross_validated(prepared, embargo=embargo), "metrics")), "log")
        best = log.where((F.col("rank") == 1) & (F.col("status") == "ok")).select("coin", "horizon", "model")
        with shuffles_dropped(self.spark):
            save_models(final_models(prepared, best), paths["models"])
        return paths


def training_sweep(spark: SparkSession, base_dir: str, embargo: bool = False) -> DataFrame:
    """Cross-validate every candidate per coin and horizon, write the
    leaderboard, refit each winner on train plus test and store it with its
    ordered feature list; return the stored models.  With ``embargo`` no
    candidate is judged on rows that its training labels have seen."""
    paths = Sweep(spark, base_dir).run(embargo)
    return load_models(spark, paths["models"])


def experiment_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leaderboard of every candidate's mean cross-validated metrics and
    status per coin and horizon, including failed fits, as written."""
    paths = Sweep(spark, base_dir).ensure()
    return spark.read.parquet(paths["log"])


def model_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning model per coin and horizon with its ordered feature list,
    as saved by the sweep (run first when the store is empty) and loaded
    back."""
    paths = Sweep(spark, base_dir).ensure()
    return load_models(spark, paths["models"])


def stored_predictions(rows: DataFrame, models: DataFrame, fill: bool) -> DataFrame:
    """Predictions of stored models for rows (coin, horizon, ts, y, features);
    missing features are filled as in training, or leave the row without one."""
    models = models.where(F.col("status") == "ok")
    matrix = rows.join(models.select("coin", "horizon", "fills"), ["coin", "horizon"]).withColumn("features", encoded(F.col("fills") if fill else None))
    fits = models.select("coin", "horizon", "model", "params", "status")
    return predictions(matrix.withColumn("fold", F.lit(0)), fits.withColumn("fold", F.lit(0)))


def highest_regimes(spark: SparkSession, uri: str) -> DataFrame:
    """(coin, horizon, highest): the regime of the largest returns over each horizon."""
    horizon = F.regexp_extract("feature", r"(\d+)$", 1).cast("int").alias("horizon")
    return components.read_centres(spark, uri).groupBy("coin", horizon).agg(F.max("cluster").alias("highest"))


def holdout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the stored models do on the holdout period, which no fit has seen.

    Per coin and horizon: labelled_rows, accuracy, baseline_accuracy (of always
    guessing the commonest training regime), lift (the difference), and top_return,
    the mean return over the horizon after rows predicted as the highest regime.
    """
    sweep = Sweep(spark, base_dir)
    paths = sweep.ensure()
    known = labelled_rows(spark.read.parquet(paths["prepared"]))
    usual = known.where(F.col("split") == "train").groupBy("coin", "horizon").agg(F.mode("y", True).alias("usual"))
    found = stored_predictions(known.where(F.col("split") == "holdout"), load_models(spark, paths["models"]), fill=True)
    w = Window.partitionBy("coin").orderBy("ts")
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead(f"pct_change_{h}", h).over(w).alias("later")) for h in rg.HORIZONS])
    returns = sweep.inputs.changes.select("coin", "ts", later.alias("r")).select("coin", "ts", F.inline("r"))
    highest = highest_regimes(spark, paths["components"])
    judged = found.join(returns, ["coin", "ts", "horizon"], "left").join(usual, ["coin", "horizon"], "left").join(highest, ["coin", "horizon"], "left")
    report = judged.groupBy("coin", "horizon").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.avg((F.col("pred") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg((F.col("usual") == F.col("y")).cast("double")).alias("baseline_accuracy"),
        F.avg(F.when(F.col("pred") == F.col("highest"), F.col("later"))).alias("top_return"),
    )
    return report.select("coin", "horizon", "labelled_rows", "accuracy", "baseline_accuracy", (F.col("accuracy") - F.col("baseline_accuracy")).alias("lift"), "top_return")


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the most recent slice (the holdout period): features rebuilt
    with full history, labels from the stored centres, outlier flags from
    the stored forests, and one regime prediction per coin and horizon on
    complete rows (NULL otherwise)."""
    sweep = Sweep(spark, base_dir)
    paths = sweep.ensure()
    inputs = sweep.inputs
    values = series_values(inputs, components.read_table(spark, paths["components"], "forests"), components.read_centres(spark, paths["components"]))
    recent = values.where(F.col("split") == "holdout")
    rows = with_leaders(recent, recent, spark.read.parquet(paths["leaders"]))
    each = rows.select("coin", "ts", *FEATURES, F.explode(F.array(*map(F.lit, rg.HORIZONS))).alias("horizon"), F.lit(None).cast("int").alias("y"))
    preds = stored_predictions(each, load_models(spark, paths["models"]), fill=False)
    return preds.groupBy("coin", "ts").pivot("horizon", list(rg.HORIZONS)).agg(F.first("pred")).select(
        "coin", "ts", *[F.col(str(h)).alias(f"pred_{h}") for h in rg.HORIZONS]
    )


def prediction_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade on the stored models' predictions alone: per coin and horizon, hold 100
    shares while the highest regime is predicted, and write down cash and stock."""
    sweep = Sweep(spark, base_dir)
    paths = sweep.ensure()
    each = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"pred_{h}").alias("prediction")) for h in rg.HORIZONS])
    scored = batch_score(spark, base_dir).select("coin", "ts", F.inline(each))
    kept = scored.join(load_models(spark, paths["models"]), ["coin", "horizon"], "left_semi")
    judged = kept.join(highest_regimes(spark, paths["components"]), ["coin", "horizon"], "left")
    prices = sweep.inputs.bars.select("coin", "ts", F.col("open").alias("price")).join(sweep.inputs.changes.select("coin", "ts", F.col("pct_change_1").alias("base_return")), ["coin", "ts"])
    signal = F.coalesce(F.col("prediction") == F.col("highest"), F.lit(False)).cast("int").alias("signal")
    signals = judged.join(prices, ["coin", "ts"]).select("coin", "horizon", "ts", "prediction", signal, "price", "base_return")
    ledger = fixed_share_ledger(signals, BARS.with_keys("horizon"))
    return ledger.select("coin", "horizon", "ts", "prediction", "signal", "positions", "price", "base_return", "cash", "stock", "total", "returns")
