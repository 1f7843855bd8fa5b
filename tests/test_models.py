"""Learners on separable classes built here (held-out accuracy), the
isolation forest on planted outliers, and the Spark-side metrics on
hand-made predictions."""

import datetime as dt
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from barwise.config import table_state
from barwise.operators import learners as L
from barwise.operators import regimes as rg
from barwise.operators.scan import CHUNK_MS
from barwise.plans import models as M
from barwise.plans.regimes import outlier_forests

T0 = dt.datetime(2026, 3, 2)


def test_leaders_are_found_hours_ahead(spark):
    price = np.random.default_rng(5).uniform(1, 2, 2460)
    rows = [(c, T0 + dt.timedelta(minutes=i), float(price[i + ahead])) for c, ahead in (("AUSDT", 960), ("BUSDT", 0)) for i in range(1500)]
    bars = spark.createDataFrame(rows, "coin string, ts timestamp, open double")
    inputs = SimpleNamespace(bars=bars, split=lambda: bars.select("coin", "ts", F.lit("train").alias("split")))
    leaders = M.ranked_leaders(inputs)
    assert [tuple(r) for r in leaders.collect()] == [("BUSDT", "AUSDT", 1)]
    values = bars.select("coin", "ts", *[F.col("open").alias(f) for f in M.SERIES], F.lit(1).alias("outlier"))
    got = M.with_leaders(bars, values, leaders).where("coin = 'BUSDT'").toPandas().sort_values("ts")
    np.testing.assert_array_equal(got["leaders_pct_change_1"], price[960:])


def test_rows_hold_the_features_of_two_leaders_by_rank(spark):
    value = {"AUSDT": 1.0, "BUSDT": 20.0, "CUSDT": 300.0}
    rows = [(c, T0 + dt.timedelta(minutes=i), *[v + i] * len(M.SERIES), -1 if c == "BUSDT" else 1) for c, v in value.items() for i in range(2) if (c, i) != ("CUSDT", 1)]
    values = spark.createDataFrame(rows, "coin string, ts timestamp, " + ", ".join(f"{f} double" for f in M.SERIES) + ", outlier int")
    leaders = spark.createDataFrame([("AUSDT", "CUSDT", 1), ("AUSDT", "BUSDT", 2)], "coin string, leader string, place int")
    got = {(r["coin"], r["ts"].minute): r for r in M.with_leaders(values, values, leaders).collect()}
    names = ["adx", "leader1_adx", "leader1_outlier", "leader2_adx", "leader2_outlier", "leader3_adx", "leader3_outlier", "leaders_pct_change_1"]
    assert [got["AUSDT", 0][n] for n in names] == [1, 300, 1, 20, -1, 0, 0, 160]
    assert [got["AUSDT", 1][n] for n in names] == [2, None, None, 21, -1, 0, 0, 21]
    assert [got["BUSDT", 0][n] for n in names] == [20, 0, 0, 0, 0, 0, 0, 0]


def test_bars_are_marked_alike_in_chunks(spark):
    rng = np.random.default_rng(2)
    rows = [("AUSDT", T0 + dt.timedelta(minutes=i), *(rng.normal(size=5).tolist() if i else [9.0] * 5)) for i in range(300)]
    rows += [("AUSDT", T0 + dt.timedelta(minutes=300), None, *[0.0] * 4), ("BUSDT", T0, *[0.0] * 5)]
    changes = spark.createDataFrame(rows, "coin string, ts timestamp, " + ", ".join(f"{f} double" for f in rg.FEATURES))
    forests = outlier_forests(changes).checkpoint()
    whole, parts = (M.outlier_marks(changes, forests, ms).toPandas().sort_values(["coin", "ts"], ignore_index=True) for ms in (CHUNK_MS, 60_000 * 50))
    assert whole.equals(parts)
    assert whole["outlier"].iloc[0] == -1 and (whole["outlier"].iloc[1:300] == 1).mean() > 0.5
    assert whole["outlier"].iloc[300:].isna().all()


def test_embargo_drops_training_labels_that_reach_into_validation(spark):
    blank = dict.fromkeys(M.FEATURES)
    ids = spark.range(40).select(F.lit("AUSDT").alias("coin"), (F.lit(T0) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("ts"), F.lit("train").alias("split"), F.lit(1).alias("target_5"))
    prepared = ids.select("*", *[F.lit(v).cast("double").alias(c) for c, v in blank.items()])
    for embargo, trained in ((False, [10, 20, 30]), (True, [5, 15, 25])):
        sizes = M.fold_rows(prepared, (5,), embargo=embargo).groupBy("fold").pivot("role").count().orderBy("fold").collect()
        assert [r["train"] for r in sizes] == trained and [r["valid"] for r in sizes] == [10, 10, 10]


def test_gaps_are_filled_from_training_rows_and_regimes_encoded(spark):
    blank = dict.fromkeys(M.FEATURES)
    base = {"coin": "AUSDT", "horizon": 5, "fold": 1}
    rows = [
        base | blank | {"role": "train", "ts": T0, "y": 1, "pct_change_1": 1.0, "pct_change_1_clust": 3},
        base | blank | {"role": "train", "ts": T0 + dt.timedelta(minutes=1), "y": 2, "pct_change_1": 3.0, "pct_change_1_clust": 2},
        base | blank | {"role": "valid", "ts": T0 + dt.timedelta(minutes=2), "y": 2},
    ]
    types = {"coin": "string", "role": "string", "ts": "timestamp", "horizon": "int", "fold": "int", "y": "int"}
    schema = ", ".join(f"{c} {types.get(c, 'int' if c in M.CATEGORICAL else 'double')}" for c in rows[0])
    table = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    last = M.encoded_rows(table, M.training_fills(table)).where("role = 'valid'").first()["features"]
    assert {name: v for name, v in zip(M.ENCODED, last, strict=True) if v} == {"pct_change_1": 2.0, "pct_change_1_clust_2": 1.0}


def test_table_state_follows_the_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "klines.parquet"))
    before = table_state(spark, str(tmp_path), "klines")
    assert table_state(spark, str(tmp_path), "klines") == before
    spark.range(1).write.mode("append").parquet(str(tmp_path / "klines.parquet"))
    assert table_state(spark, str(tmp_path), "klines") != before


def test_forest_flags_planted_outliers():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(500, 3))
    X[:4] = 12.0
    s = L.forest_scores(L.fit_forest(X), X)
    assert (s[:4] > 0.5).all()
    assert s[:4].min() > np.quantile(s[4:], 0.99)


def test_metrics_of_perfect_and_inverted_scores(spark):
    rows = []
    for i in range(20):
        y = 1 + i % 2
        good = [0.9, 0.1] if y == 1 else [0.1, 0.9]
        bad = good[::-1]
        ts = T0 + dt.timedelta(minutes=i)
        rows.append(("good", "AUSDT", 5, 1, ts, y, y, [1, 2], good, "ok"))
        rows.append(("bad", "AUSDT", 5, 1, ts, y, 3 - y, [1, 2], bad, "ok"))
    rows.append(("broken", "AUSDT", 5, 1, T0, 1, None, None, None, "failed: singular"))
    preds = spark.createDataFrame(rows, M.PRED_SCHEMA)
    m = M.fold_metrics(preds).toPandas().set_index("model")
    assert m.loc["good", "accuracy"] == 1.0 and m.loc["good", "auc"] == 1.0 and m.loc["good", "kappa"] == 1.0
    assert m.loc["bad", "accuracy"] == 0.0 and m.loc["bad", "auc"] == 0.0
    assert m.loc["broken", "status"].startswith("failed") and np.isnan(m.loc["broken", "accuracy"])
    lb = M.leaderboard(M.fold_metrics(preds)).toPandas().set_index("model")
    assert lb.loc["good", "rank"] == 1 and lb.loc["broken", "rank"] == 3


def test_folds_are_found_without_shuffling_features(spark):
    ids = spark.range(40).select(F.lit("AUSDT").alias("coin"), F.timestamp_seconds("id").alias("ts"), F.lit("train").alias("split"), F.lit(1).alias("target_5"))
    prepared = ids.select("*", *[F.col("ts").cast("double").alias(c) for c in M.FEATURES])
    plan = M.fold_rows(prepared, (5,))._jdf.queryExecution().optimizedPlan().toString()
    assert "adx" not in plan[plan.index("Window") :] and "strategy=broadcast" in plan


def test_rows_without_a_label_are_predicted(spark):
    fit = L.dumps({"linear": np.array([[-1.0], [1.0]]), "constant": np.zeros(2), "classes": np.array([1, 2])})
    fits = spark.createDataFrame([("AUSDT", 5, 0, "ridge", fit, "ok")], "coin string, horizon int, fold int, model string, params string, status string")
    rows = [("AUSDT", 5, 0, T0 + dt.timedelta(minutes=i), [x], y) for i, (x, y) in enumerate([(3.0, None), (-3.0, 1), (None, None)])]
    table = spark.createDataFrame(rows, "coin string, horizon int, fold int, ts timestamp, features array<double>, y int")
    got = M.predictions(table, fits).orderBy("ts").collect()
    assert [(r["ts"], r["y"], r["pred"]) for r in got] == [(rows[0][3], None, 2), (rows[1][3], 1, 1), (rows[2][3], None, None)]


def test_counts_of_predictions_give_the_auc_with_ties():
    rng = np.random.default_rng(6)
    y, scores = rng.integers(1, 4, 60), rng.integers(0, 5, (60, 3)).astype(float)
    lines = list(M.counted(("lda", "AUSDT", 5, 1), y, scores.argmax(axis=1) + 1, np.array([1, 2, 3]), scores, "ok"))
    for i, c in enumerate((1, 2, 3)):
        own, others = scores[y == c, i], scores[y != c, i]
        wins = (own[:, None] > others).sum() + (own[:, None] == others).sum() / 2
        mine = [line for line in lines if line[5] == i]
        assert sum(line[-1] for line in mine) == wins and sum(line[-2] for line in mine) == len(y)


def test_bars_get_leaders_without_being_joined(spark):
    schema = "coin string, ts timestamp, " + ", ".join(f"{f} double" for f in M.SERIES) + ", outlier int"
    leaders = spark.createDataFrame([("AUSDT", "BUSDT", 1)], "coin string, leader string, place int")
    values = spark.createDataFrame([("AUSDT", T0, *[1.0] * len(M.SERIES), 1)], schema)
    plan = M.with_leaders(values, values, leaders)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and all("Cross" in line or "strategy=broadcast" in line for line in joins)
