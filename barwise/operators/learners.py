"""Scores of the regime classifiers, and an isolation forest.

A classifier is a dict of NumPy arrays that round-trips through JSON.  Naive Bayes
(``nb``), linear discriminant (``lda``) and ridge (``ridge``) are fitted in
``linear_models``; logistic regression (``lr``), boosted stumps (``ada``) and
gradient-boosted trees (``gbt``) in ``iterated_models``.
"""

from __future__ import annotations

import json

import numpy as np

MODELS = ("lr", "lda", "nb", "ada", "gbt", "ridge")


def softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def scores_lr(m, X):
    return softmax((X - m["mu"]) / m["sd"] @ m["theta"][:, 1:].T + m["theta"][:, 0])


def scores_sums(m, X):
    """Of the models in ``linear_models``: weighted features and, if the model has
    them, weighted squares."""
    S = X @ m["linear"].T + m["constant"]
    return S + X**2 @ m["square"].T if "square" in m else S


def scores_probable(m, X):
    return softmax(scores_sums(m, X))


def scores_ada(m, X):
    """Each class's share of the stumps' votes."""
    votes = np.zeros((len(X), int(m["k"][0])))
    for j, t, left, right, alpha in m["stumps"]:
        votes[np.arange(len(X)), np.where(X[:, int(j)] <= t, left, right).astype(int)] += alpha
    total = votes.sum(axis=1, keepdims=True)
    return np.where(total > 0, votes / np.where(total > 0, total, 1), 1.0 / votes.shape[1])


def tree_nodes(tree, X):
    """The node where each row ends in a tree of rows (feature or -1, cut, value);
    node i has the children 2i and 2i + 1, and the root is node 1."""
    at, rows = np.ones(len(X), dtype=np.int64), np.arange(len(X))
    while True:
        feature = tree[at, 0].astype(np.int64)
        inner = feature >= 0
        if not inner.any():
            return at
        at = np.where(inner, 2 * at + (X[rows, np.maximum(feature, 0)] > tree[at, 1]), at)


def boosted_scores(m, X):
    """The sums over all trees, before they become probabilities."""
    scores = np.tile(m["base"], (len(X), 1))
    for trees in m["trees"]:
        for c, tree in enumerate(trees):
            scores[:, c] += tree[tree_nodes(tree, X), 2]
    return scores


def scores_gbt(m, X):
    return softmax(boosted_scores(m, X))


SCORE = {"lr": scores_lr, "lda": scores_probable, "nb": scores_probable, "ada": scores_ada, "gbt": scores_gbt, "ridge": scores_sums}


def predict(params: dict, model: str, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    S = SCORE[model](params, X)
    return params["classes"][S.argmax(axis=1)], S


def dumps(params: dict) -> str:
    return json.dumps({k: np.asarray(v).tolist() for k, v in params.items()})


def loads(text: str) -> dict:
    return {k: np.array(v, dtype=float) for k, v in json.loads(text).items()}


# ---------------------------------------------------------------- isolation forest


def _c(n):
    """Average path length of an unsuccessful search in a binary tree of n
    points."""
    if n <= 1:
        return 0.0
    return 2.0 * (np.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def fit_forest(X: np.ndarray, trees: int = 100, max_samples: int = 100, seed: int = 1) -> dict:
    """Isolation forest: each tree isolates a random subsample with random
    feature/split choices until points are alone or the height limit is
    reached.  Trees are stored as flat node arrays."""
    rng = np.random.default_rng(seed)
    n, p = X.shape
    psi = min(max_samples, n)
    limit = int(np.ceil(np.log2(max(psi, 2))))
    nodes = []  # tree, node, feature, split, left, right, size
    for t in range(trees):
        idx = rng.choice(n, size=psi, replace=False)
        stack = [(0, idx, 0)]
        next_id = 1
        while stack:
            node, rows, depth = stack.pop()
            Xn = X[rows]
            spread = Xn.max(axis=0) - Xn.min(axis=0) if len(rows) else np.zeros(p)
            usable = np.flatnonzero(spread > 0)
            if depth >= limit or len(rows) <= 1 or len(usable) == 0:
                nodes.append([t, node, -1, 0.0, -1, -1, len(rows)])
                continue
            f = int(rng.choice(usable))
            lo, hi = Xn[:, f].min(), Xn[:, f].max()
            split = float(rng.uniform(lo, hi))
            left, right = next_id, next_id + 1
            next_id += 2
            nodes.append([t, node, f, split, left, right, len(rows)])
            stack.append((left, rows[Xn[:, f] < split], depth + 1))
            stack.append((right, rows[Xn[:, f] >= split], depth + 1))
    return {"nodes": np.array(nodes, dtype=float), "psi": np.array([psi]), "trees": np.array([trees])}


def forest_scores(forest: dict, X: np.ndarray) -> np.ndarray:
    """Anomaly score ``2^(-mean path length / c(psi))`` per row.  All rows
    descend each tree together, one level per step."""
    nodes = forest["nodes"]
    trees = int(forest["trees"][0])
    psi = int(forest["psi"][0])
    depth_sum = np.zeros(len(X))
    rows = np.arange(len(X))
    for t in range(trees):
        tn = nodes[nodes[:, 0] == t]
        size = int(tn[:, 1].max()) + 1
        feat = np.full(size, -1, dtype=np.int64)
        split = np.zeros(size)
        left = np.zeros(size, dtype=np.int64)
        right = np.zeros(size, dtype=np.int64)
        count = np.zeros(size)
        ids = tn[:, 1].astype(np.int64)
        feat[ids] = tn[:, 2].astype(np.int64)
        split[ids] = tn[:, 3]
        left[ids] = tn[:, 4].astype(np.int64)
        right[ids] = tn[:, 5].astype(np.int64)
        count[ids] = tn[:, 6]
        node = np.zeros(len(X), dtype=np.int64)
        depth = np.zeros(len(X))
        active = feat[node] >= 0
        while active.any():
            f = feat[node]
            go_left = X[rows, np.maximum(f, 0)] < split[node]
            nxt = np.where(go_left, left[node], right[node])
            node = np.where(active, nxt, node)
            depth += active
            active = feat[node] >= 0
        leaf_c = np.array([_c(int(v)) for v in count])
        depth_sum += depth + leaf_c[node]
    return 2.0 ** (-(depth_sum / trees) / _c(psi))
