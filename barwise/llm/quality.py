"""Document quality by histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.logistic import sigmoid

STATISTICS = ("words", "word_length", "upper", "digits", "marks", "spaces", "other_bytes", "lines", "distinct_words", "repeats_next", "top_word", "marked_words", "bare_marks", "distinct_lines")
_CLASS = np.full(256, 4)
for _k, _range in enumerate(((65, 91), (97, 123), (48, 58))):
    _CLASS[_range[0] : _range[1]] = _k
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[128:] = 5


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; shares are in [0, 1]."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    upper, lower, digits, spaces, marks, other = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=6)[:6] if data else np.zeros(6)
    upper_share = upper / max(upper + lower, 1)
    counts = Counter(words)
    lines = data.splitlines()
    marked = sum(map(_ends_marked, words))
    return [
        np.log1p(len(words)), sum(map(len, words)) / n, upper_share, digits / size, marks / size, spaces / size, other / size,
        len(lines) / n, len(counts) / n, sum(map(bytes.__eq__, words, words[1:])) / n, max(counts.values(), default=0) / n,
        marked / n, sum(len(w) == 1 and not w.isalnum() for w in counts) / n, len(set(lines)) / max(len(lines), 1),
    ]


def _ends_marked(word: bytes) -> bool:
    """Whether a word ends in two or more marks."""
    return len(word) > 2 and word[-2] < 128 and not word[-2:-1].isalnum() and not word[-1:].isalnum()


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth as flat arrays: node i has the
    children 2i+1 and 2i+2, and values above the threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def grow(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost the logistic loss.  Each split is the best over a histogram of the
    gradients in ``bins`` quantile bins of every feature."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1) if len(x) else np.zeros((0, x.shape[1]), int)
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(y), base)
    for t in range(trees if len(x) else 0):
        p = sigmoid(total)
        gradient, curvature, node = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, e in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curvature, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                at = gain[:, : len(e)].argmax(axis=1) if len(e) else np.zeros(width, int)
                better = (gain[np.arange(width), at] > best) & (len(e) > 0)
                best = np.where(better, gain[np.arange(width), at], best)
                cut = np.where(better, at, cut)
                for k in np.flatnonzero(better):
                    feature[t, first + k], threshold[t, first + k] = f, e[at[k]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[t, node]] > cut[node - first])
        g, h = np.bincount(node - inner, gradient, inner + 1), np.bincount(node - inner, curvature, inner + 1)
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, base)


def text_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return computed(text)


def fit(labelled: DataFrame) -> Trees:
    """Learn from a bounded table of (text, label) rows; only their statistics
    come to the driver.  Without rows every text scores 0.5."""
    rows = labelled.select("label", text_statistics(F.col("text")).alias("x")).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(STATISTICS))
    order = np.lexsort((*x.T, rows["label"]))
    return grow(x[order], rows["label"].to_numpy(dtype=float)[order])


def score(trees: Trees, text: Column) -> Column:
    """The probability of label 1; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], dtype=float).reshape(len(texts), len(STATISTICS))
        return pd.Series(sigmoid(trees.margin(x)))

    return scored(text)


def fit_labels(spark: SparkSession, docs: DataFrame, base_dir: str, max_labels: int = 50_000) -> Trees:
    """The model of the labels outside the held-out fold."""
    labels = tables.read(spark, base_dir, "labels").where(tables.fold(F.col("doc_id"), 5) != 0)
    return fit(tables.labelled_texts(docs, labels, "quality", max_labels))


def quality_scores(spark: SparkSession, base_dir: str, max_labels: int = 50_000) -> DataFrame:
    """How good every document is, learned from the labelled ones.

    Columns: doc_id, held_out (not learned from), score in [0, 1], predicted
    (1 from 0.3 on, which spares documents in doubt).  Documents whose CRC-32
    fold of 5 is 0 are held out.  At most ``max_labels`` labels are learned from.
    """
    docs = tables.read(spark, base_dir, "documents")
    trees = fit_labels(spark, docs, base_dir, max_labels)
    scored = docs.select("doc_id", tables.in_fold(F.col("doc_id"), 5, 0).alias("held_out"), score(trees, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
