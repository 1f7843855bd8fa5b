"""Regime jobs against brute-force versions and their stated laws."""

import itertools

import numpy as np
import pytest
from _oracle import duck

from barwise.operators import regimes as rg
from barwise.plans import regimes as R
from barwise.plans.common import CLEAN_BARS_SQL


def brute_sse(values, k):
    u = np.unique(values)
    if k >= len(u):
        return 0.0
    best = np.inf
    for cuts in itertools.combinations(range(1, len(u)), k - 1):
        b = [0, *cuts, len(u)]
        tot = 0.0
        for a, c in zip(b[:-1], b[1:]):
            seg = values[(values >= u[a]) & (values <= u[c - 1])]
            tot += ((seg - seg.mean()) ** 2).sum()
        best = min(best, tot)
    return best


@pytest.mark.parametrize("seed", range(20))
def test_exact_partition_matches_enumeration(seed):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=rng.integers(1, 11)), 1)
    vals, w, sse, A = rg.optimal_partitions(x)
    for k in range(1, 6):
        assert abs(sse[k] - brute_sse(x, k)) < 1e-9
    assert all(sse[k] >= sse[k + 1] - 1e-12 for k in range(1, 10))


def test_elbow_rule():
    flat = np.array([0.0] + [5.0] * 10)
    assert rg.elbow(flat) == 2
    knee = np.array([0, 100, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=float)
    assert rg.elbow(knee) == 2
    steps = np.array([0, 100, 60, 5, 4, 3, 2, 1.5, 1.2, 1.1, 1.0])
    assert rg.elbow(steps) == 3


@pytest.fixture(scope="module")
def clean(sf001):
    return duck(sf001, f"WITH {CLEAN_BARS_SQL} SELECT coin, ts, open FROM clean ORDER BY coin, ts")


def test_labels_are_nearest_training_centre(spark, sf001, clean):
    centres = R.return_clusters(spark, sf001).toPandas()
    labels = R.assign_clusters(spark, sf001).toPandas()
    c = clean.copy()
    c["pct_change_5"] = c.groupby("coin")["open"].transform(lambda s: s / s.shift(5) - 1)
    m = c.merge(labels, on=["coin", "ts"])
    for coin, g in m.groupby("coin"):
        cent = centres[(centres.coin == coin) & (centres.feature == "pct_change_5")].sort_values("cluster")["centroid"].to_numpy()
        x = g["pct_change_5"].to_numpy()
        ok = ~np.isnan(x)
        mids = (cent[1:] + cent[:-1]) / 2
        want = 1 + (x[ok, None] > mids[None, :]).sum(axis=1)
        assert np.array_equal(g["pct_change_5_clust"].to_numpy()[ok].astype(int), want)
        assert g["pct_change_5_clust"][~ok].isna().all()


def test_clusters_are_ordered_intervals(spark, sf001):
    d = R.return_clusters(spark, sf001).toPandas().sort_values(["coin", "feature", "cluster"])
    for _, g in d.groupby(["coin", "feature"]):
        assert (g["lower"] <= g["centroid"]).all() and (g["centroid"] <= g["upper"]).all()
        assert (g["upper"].to_numpy()[:-1] < g["lower"].to_numpy()[1:]).all()
    k = R.elbow_k(spark, sf001).toPandas()
    assert k["k"].between(1, 10).all() and (k["sse_k"] <= k["sse_1"] + 1e-12).all()


def test_forward_target_is_the_label_h_rows_ahead(spark, sf001):
    labels = R.assign_clusters(spark, sf001).toPandas().sort_values(["coin", "ts"])
    targets = R.forward_target(spark, sf001).toPandas().sort_values(["coin", "ts"])
    m = labels.merge(targets, on=["coin", "ts"])
    for h in (5, 60):
        want = m.groupby("coin")[f"pct_change_{h}_clust"].shift(-h)
        got = m[f"target_{h}"]
        assert ((got.isna() & want.isna()) | (got == want)).all()


def test_folds_follow_their_laws(spark, sf001):
    f = R.time_series_folds(spark, sf001).toPandas().sort_values(["coin", "horizon", "fold"])
    assert len(f) > 0
    for _, g in f.groupby(["coin", "horizon"]):
        assert list(g["fold"]) == [1, 2, 3][: len(g)]
        assert (g["train_last_ts"] < g["valid_first_ts"]).all()
        assert (g["valid_last_ts"].to_numpy()[:-1] < g["valid_first_ts"].to_numpy()[1:]).all()
        assert (np.diff(g["train_rows"]) > 0).all()


def test_split_summary_adds_up(spark, sf001):
    s = R.split_summary(spark, sf001).toPandas()
    assert s["rows"].sum() == R.split_dataset(spark, sf001).count()


def test_approximate_quantiles_are_close_in_rank(spark, sf001):
    q = R.return_quantiles_approx(spark, sf001).toPandas()
    exact = R.RegimeInputs(spark, sf001).train_values().toPandas()
    for _, row in q.iterrows():
        x = np.sort(exact[(exact.coin == row.coin) & (exact.feature == row.feature)]["x"].to_numpy())
        n = len(x)
        assert n == row["n"]
        for p in (10, 25, 50, 75, 90):
            v = row[f"q{p}"]
            positions = np.flatnonzero(x == v) + 1
            assert len(positions) > 0
            assert np.min(np.abs(positions - p / 100 * n)) <= 0.01 * n + 1


def test_cluster_describe_is_within_intervals(spark, sf001):
    d = R.cluster_describe(spark, sf001).toPandas()
    c = R.return_clusters(spark, sf001).toPandas()
    m = d.merge(c, on=["coin", "feature", "cluster"])
    assert (m["min"] >= m["lower"] - 1e-12).all() and (m["max"] <= m["upper"] + 1e-12).all()
    assert (m["q25"] <= m["q50"]).all() and (m["q50"] <= m["q75"]).all()


def test_lead_lag_on_listed_pairs_agrees_with_all_pairs(spark, sf001):
    from barwise.plans.common import clean_bars
    from barwise.plans.leadlag import lead_lag_edges

    bars = clean_bars(spark, sf001, ())
    everything = lead_lag_edges(bars, 48).toPandas()
    pairs = spark.createDataFrame([(1, "BABABUSDT", "ORBXUSDT")], "pair_id bigint, left_coin string, right_coin string")
    listed = lead_lag_edges(bars, 48, pairs=pairs).toPandas()
    assert len(listed) == 1
    row = listed.iloc[0]
    same = everything[(everything.leader == row.leader) & (everything.follower == row.follower)]
    assert len(same) == 1 and abs(same.iloc[0]["corr"] - row["corr"]) < 1e-12


def test_clustering_takes_few_steps_for_many_values(monkeypatch):
    calls = []
    costs = rg._segment_costs
    monkeypatch.setattr(rg, "_segment_costs", lambda *a: calls.append(1) or costs(*a))
    values = np.random.default_rng(6).normal(size=4000)
    sse = rg.optimal_partitions(values)[2]
    assert len(calls) <= 9 * 12  # halving 4,000 values twelve times for each further cluster
    cut = np.sort(values)
    split = min(cut[:i].var() * i + cut[i:].var() * (4000 - i) for i in range(1, 4000))
    assert np.isclose(sse[2], split)
