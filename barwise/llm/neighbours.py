"""Approximate nearest neighbours through a low-dimensional projection.

Vectors are projected on a few random Gaussian directions and dealt into the cells
of a kd-tree over the projected points.  For two vectors at distance r, the squared
projected distance over r squared follows a chi-square law.  A query therefore
verifies its projected neighbours in order of distance, and stops once the law
says that a vector this far off in the projection is hardly among the nearest.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables

#: Projected dimensions, vectors of a cell, and points that place the cells' cuts.
DIMENSIONS, CELL, SAMPLE = 8, 4096, 20_000
#: Projected neighbours verified between two looks at the stopping test.
STEP = 256


def chi_square_quantile(p: float, dimensions: int) -> float:
    """By Wilson and Hilferty's approximation."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


@dataclass(frozen=True)
class Cells:
    """A complete kd-tree in arrays: node i has the children 2i+1 and 2i+2, and
    points above the cut go right.  ``low`` and ``high`` bound the leaves."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(len(self.low).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """The cells of which some part is that near to a point."""
        off = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((off**2).sum(axis=1) <= squared)


def kd_cells(points: np.ndarray, depth: int) -> Cells:
    """Cut the widest axis at the median, ``depth`` times over."""
    inner, width = 2**depth - 1, points.shape[1]
    axis, cut = np.zeros(inner, dtype=np.int64), np.zeros(inner)
    low, high = np.full((2 * inner + 1, width), -np.inf), np.full((2 * inner + 1, width), np.inf)
    held = {0: points}
    for node in range(inner):
        own = held.pop(node)
        if len(own):
            axis[node] = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            cut[node] = np.median(own[:, axis[node]])
        right = own[:, axis[node]] > cut[node]
        for child, part in ((2 * node + 1, own[~right]), (2 * node + 2, own[right])):
            held[child], low[child], high[child] = part, low[node], high[node]
        high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = cut[node]
    return Cells(axis, cut, low[inner:], high[inner:])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(points: pd.DataFrame, queries: pd.DataFrame, count: int, ratio: float) -> pd.DataFrame:
    """For each query the nearest of these points that the stopping test lets it
    verify, ``count`` at most.  ``radius`` is a distance that they must beat."""
    vectors, flat = np.stack(points["vector"]), np.stack(points["flat"])
    found = []
    for query, vector, at, radius in zip(queries["query"], queries["vector"], queries["flat"], queries["radius"], strict=True):
        near = ((flat - at) ** 2).sum(axis=1)
        order = np.argsort(near, kind="stable")
        rows, distances = np.zeros(0, dtype=np.int64), np.zeros(0)
        for k in range(0, len(order), STEP):
            if near[order[k]] > ratio * radius**2:
                break
            part = order[k : k + STEP]
            rows = np.concatenate([rows, part])
            distances = np.concatenate([distances, np.sqrt(((vectors[part] - vector) ** 2).sum(axis=1))])
            if len(rows) > count:
                best = np.argpartition(distances, count - 1)[:count]
                # ties with the last stay, as ids decide between them
                best = np.flatnonzero(distances <= distances[best].max())
                rows, distances = rows[best], distances[best]
            if len(rows) >= count:
                radius = min(radius, float(np.partition(distances, count - 1)[count - 1]))
        found.append(pd.DataFrame({"query": query, "score": distances, "ids": points["ids"].to_numpy()[rows]}))
    return pd.concat(found, ignore_index=True)


def nearest(rows: DataFrame, is_query: Column, count: int = 10, confidence: float = 0.97, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest rows found for each
    row of (vec_id, embedding) that ``is_query`` selects, without itself.

    The score is the Euclidean distance in double precision; of equals the
    smaller vec_id comes first.  Each true neighbour is found with a chance of
    about ``confidence``.  Rows with a NULL id or a vector that is NULL, zero or
    not finite take no part, nor do vectors of another length than most.  A
    repeated vec_id counts once, with its smallest vector.
    """
    good = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    once = good.groupBy("vec_id", "asks").agg(F.min("vector").alias("vector"))
    usual = once.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 1
    once = tables.stored(once.where(F.size("vector") == length))
    directions = np.random.default_rng(seed).standard_normal((length, DIMENSIONS))

    @F.pandas_udf("array<double>")
    def projected(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors) @ directions)) if len(vectors) else pd.Series([], dtype=object)

    # Of equal vectors only the smallest ids can be among the nearest; one more
    # than asked for, as a query leaves out itself.
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = tables.stored(distinct.withColumn("flat", projected("vector")))
    total = points.count()
    sample = tables.spread_sample(points, F.col("ids"), SAMPLE).select("flat").toPandas()
    depth = min(max(0, int(np.ceil(np.log2(max(total, 1) / CELL)))), int(np.log2(SAMPLE / 8)))
    cells = kd_cells(np.array(sample["flat"].tolist(), dtype=float).reshape(-1, DIMENSIONS), depth)
    ratio = chi_square_quantile(confidence, DIMENSIONS)

    @F.pandas_udf("int")
    def cell_of(flat: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.stack(flat)) if len(flat) else np.zeros(0), dtype="int32")

    placed = points.withColumn("cell", cell_of("flat"))
    asked = once.where("asks").groupBy("vector").agg(F.min("vec_id").alias("query"))
    queries = tables.stored(placed.drop("ids").join(asked, "vector"))
    found_schema = "query long, score double, ids array<long>"

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(queries):
            return pd.DataFrame(columns=["query", "score", "ids"], dtype=object)
        return _search(points, queries, count + 1, ratio)

    def searched(queries: DataFrame) -> DataFrame:
        queries = queries.select(*[F.col(c).alias(c) for c in ("query", "vector", "flat", "radius", "cell")])  # columns of their own
        return placed.groupBy("cell").cogroup(queries.groupBy("cell")).applyInPandas(search, found_schema)

    home = tables.stored(searched(queries.withColumn("radius", F.lit(float("inf")))))
    ranked = home.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "ids")))
    radius = ranked.where(F.col("place") == count + 1).select("query", F.col("score").alias("radius"))

    @F.pandas_udf("array<int>")
    def others(flat: pd.Series, cell: pd.Series, radius: pd.Series) -> pd.Series:
        return pd.Series([[c for c in cells.within(f, ratio * r * r).tolist() if c != own] for f, own, r in zip(flat, cell, radius, strict=True)], dtype=object)

    wide = queries.join(radius, "query", "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    visits = wide.withColumn("cell", F.explode(others("flat", "cell", "radius")))
    found = home.union(searched(visits)).select("query", "score", F.explode("ids").alias("vec_id"))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))).where(F.col("place") <= count + 1)
    asking = once.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(asked, "vector").drop("vector")
    answers = asking.join(best.drop("place"), "query").where("query_id <> vec_id")
    answers = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return answers.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth one.

    Columns: query_id, rank from 1, vec_id, score (Euclidean distance).
    """
    return nearest(tables.read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
