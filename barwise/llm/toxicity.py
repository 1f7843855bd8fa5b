"""Toxic passages by maximum-scoring segments.

Words get log-odds between toxic and clean texts under a Dirichlet prior; a
word that is too rare for a sure score gets that of its stem.
One linear scan of a text finds all its maximal scoring segments, which are
the toxic passages.  Their scores are judged against the extreme-value law that
the best segment of a clean text of the same length follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.logistic import fit_logistic, sigmoid

#: Words and stems are hashed to so many buckets each, which bounds the model at 8 MB.
BUCKETS = 1 << 20
#: The first letters of a word, which merge inflected and compound forms.
STEM = 5
#: Counts are kept in eighths, so that damped counts add up exactly.
UNIT = 8
EULER = 0.5772156649015329


def token_buckets(text: Column) -> Column:
    """The lower-cased words of a text, in order: the hash bucket of each word
    times ``BUCKETS``, plus that of its stem."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)) * BUCKETS + F.pmod(F.xxhash64(F.substring(w, 1, STEM)), F.lit(BUCKETS)))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in linear time.

    These are the disjoint stretches of greatest total score: none can be
    extended or joined with a neighbour for a higher one.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, float(total[i]), float(total[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                # every later candidate starts from a higher sum than this one
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((start, i + 1, before, after, j))
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [(s, e, after - before) for s, e, before, after, _ in found]


def log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float, z: float, drift: float, unsure: np.ndarray | float = 0.0) -> np.ndarray:
    """Token scores from damped counts: the log-odds ratio under a Dirichlet
    prior of ``prior`` tokens spread as in both classes together, ``unsure`` where
    it is less than ``z`` standard deviations from 0, less ``drift`` a token."""
    both = toxic + clean
    alpha = prior * (both + 0.5) / (both + 0.5).sum()
    t, c = toxic + alpha, clean + alpha
    ratio = np.log(t / (t.sum() - t)) - np.log(c / (c.sum() - c))
    sure = np.abs(ratio) > z * np.sqrt(1 / t + 1 / c)
    return (np.where(sure, np.maximum(ratio, -1.0), unsure) - drift).astype(np.float32)


def gumbel_scale(scores: np.ndarray, weight: np.ndarray) -> float:
    """The lambda with mean exp(lambda * score) of 1 over clean tokens, the decay
    rate of segment scores; needs a negative mean score."""
    p = weight / max(weight.sum(), 1e-9)
    if not (p[scores > 0] > 0).any():
        return 1.0
    low, high = 1e-6, 1.0
    while (p * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if (p * np.exp(mid * scores)).sum() < 1 else (low, mid)
    return high


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  #: score by word bucket, NaN where no labelled text has the word
    stems: np.ndarray
    scale: float
    log_k: float
    link: np.ndarray

    def weights(self, tokens: np.ndarray) -> np.ndarray:
        known = self.words[tokens // BUCKETS]
        return np.where(np.isnan(known), self.stems[tokens % BUCKETS], known)

    def evidence(self, tokens: np.ndarray) -> tuple[list[tuple[int, int, float]], float, float]:
        """The significant passages, the best normalised score, and the sum of
        the significant ones.  A normalised score is above 0 where less than
        one passage as high is expected in a clean text of this length."""
        found = segments(self.weights(tokens)) if len(tokens) else []
        level = self.log_k + np.log(max(len(tokens), 1))
        scored = [(s, e, self.scale * x - level) for s, e, x in found]
        significant = [x for x in scored if x[2] > 0]
        best = max((x[2] for x in scored), default=-level)
        return significant, best, sum(x[2] for x in significant)

    def score(self, text: Column) -> Column:
        """struct<score double, passages array<struct<first_word int,
        end_word int, score double>>>; a NULL text counts as empty."""
        model = self

        @F.pandas_udf("score double, passages array<struct<first_word: int, end_word: int, score: double>>")
        def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [model.evidence(np.asarray(t, dtype=np.int64)) for t in batch]
                x = np.array([features(b, s) for _, b, s in rows]).reshape(len(rows), 2)
                yield pd.DataFrame({"score": sigmoid(model.link[0] + x @ model.link[1:]), "passages": [[{"first_word": a, "end_word": e, "score": float(v)} for a, e, v in p] for p, _, _ in rows]})

        return judged(token_buckets(text))


def features(best: float, total: float) -> tuple[float, float]:
    return max(best, -8.0), float(np.log1p(total))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts by label of words and, from bucket ``BUCKETS`` on, of stems; a text's
    repeats count by their log, so that one repetitive text can't vouch for its words.
    ``stem`` is the bucket of a word's stem."""
    totals = np.zeros((2, 2 * BUCKETS), dtype=np.int64)
    stem = np.zeros(2 * BUCKETS, dtype=np.int64)
    for batch in batches:
        for tokens, label in zip(batch["tokens"], batch["label"], strict=True):
            words, stems = np.divmod(np.asarray(tokens, dtype=np.int64), BUCKETS)
            stem[words] = stems
            bucket, n = np.unique(np.concatenate([words, BUCKETS + stems]), return_counts=True)
            totals[int(label > 0), bucket] += np.rint(UNIT * np.log2(1 + n)).astype(np.int64)
    seen = np.flatnonzero(totals.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "stem": stem[seen], "clean": totals[0, seen], "toxic": totals[1, seen]})


def fit(labelled: DataFrame, prior: float = 8000.0, z: float = 2.5, drift: float = 0.25) -> ToxicityModel:
    """Learn from (text, label) rows with label 1 for toxic.

    Three quarters of the texts, by hash, give the token scores.  The others
    give the extreme-value constant and the link to a probability, so neither
    rests on texts that the scores have seen.  Without rows, or with one label
    only, every text gets about the same score.
    """
    rows = labelled.select(token_buckets(F.col("text")).alias("tokens"), "label", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("later"))
    counts = rows.where("not later").mapInPandas(_counts, "bucket long, stem long, clean long, toxic long").groupBy("bucket").agg(F.max("stem").alias("stem"), F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    toxic, clean = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    toxic[counts["bucket"]], clean[counts["bucket"]] = counts["toxic"] / UNIT, counts["clean"] / UNIT
    stems = log_odds(toxic[BUCKETS:], clean[BUCKETS:], prior, z, drift)
    seen = counts[counts["bucket"] < BUCKETS]
    known, stem = seen["bucket"].to_numpy(), seen["stem"].to_numpy()
    by_stem = np.full(BUCKETS, np.nan)
    by_stem[known] = stems[stem] + drift
    words = log_odds(toxic[:BUCKETS], clean[:BUCKETS], prior, z, drift, by_stem)
    scale = gumbel_scale(words[known].astype(float), clean[known])
    first = ToxicityModel(words, stems, scale, 0.0, np.zeros(3))

    @F.pandas_udf("n long, best double, scores array<double>")
    def normalised(tokens: pd.Series) -> pd.DataFrame:
        out = []
        for t in tokens:
            found = [first.scale * x for _, _, x in segments(first.weights(np.asarray(t, dtype=np.int64)))] if len(t) else []
            out.append((len(t), max(found, default=0.0), found))
        return pd.DataFrame(out, columns=["n", "best", "scores"])

    rest = rows.where("later").select("label", normalised("tokens").alias("x")).select("label", "x.*").toPandas()
    length = np.log(np.maximum(rest["n"].to_numpy(dtype=float), 1))
    background = (rest["label"] == 0).to_numpy() & (rest["best"] > 0).to_numpy()
    log_k = float(np.mean(rest["best"].to_numpy()[background] - length[background]) - EULER) if background.any() else 0.0
    x = np.array([features(b - log_k - n, sum(s - log_k - n for s in found if s > log_k + n)) for b, n, found in zip(rest["best"], length, rest["scores"], strict=True)]).reshape(len(rest), 2)
    return replace(first, log_k=log_k, link=fit_logistic(x, rest["label"].to_numpy() > 0))


def toxicity_scores(spark: SparkSession, base_dir: str, max_labels: int = 50_000) -> DataFrame:
    """How toxic every document is, learned from the labelled ones.

    Columns: doc_id, held_out (not learned from), score in [0, 1], predicted
    (1 from 0.5 on), and the number of toxic passages.  Documents whose CRC-32
    fold of 5 is 0 are held out.  At most ``max_labels`` labels are learned from.
    """
    docs = tables.read(spark, base_dir, "documents")
    model = fit_labels(spark, docs, base_dir, max_labels)
    scored = docs.select("doc_id", tables.in_fold(F.col("doc_id"), 5, 0).alias("held_out"), model.score(F.col("text")).alias("x"))
    return scored.select("doc_id", "held_out", "x.score", (F.col("x.score") >= 0.5).cast("int").alias("predicted"), F.size("x.passages").alias("passages"))


def fit_labels(spark: SparkSession, docs: DataFrame, base_dir: str, max_labels: int = 50_000) -> ToxicityModel:
    """The model of the labels outside the held-out fold."""
    labels = tables.read(spark, base_dir, "labels").where(tables.fold(F.col("doc_id"), 5) != 0)
    return fit(tables.labelled_texts(docs, labels, "toxic", max_labels))
