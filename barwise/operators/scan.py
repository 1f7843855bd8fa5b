"""Smoothed series of any length, computed chunk by chunk and still exact.

Exponential and Wilder averages, and chains of them, are linear in their state: a
chunk of rows turns the state before it into ``matrix @ state + offset``.  So every
chunk is first summed up on its own.  Chaining these small summaries of a series
gives each chunk's start, and a second pass over the rows gives the values.  No task
holds more than one chunk, and warm-up rules hold across chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barwise.operators.series import BARS, SeriesSpec

#: 30 days: 43,200 one-minute bars a chunk.
CHUNK_MS = 30 * 86_400_000

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Smoother:
    """``y = keep * y + gain * v`` for the values v of ``source``.

    Values count from row ``start`` of the series.  The first ``warm`` of them are
    only added up, ``warm_gain`` times each; the result is y's first value.  The
    source is an input, an earlier smoother, or a weighted sum of earlier smoothers.
    No value is shown before row ``hidden``.
    """

    source: str | Mapping[str, float]
    start: int
    warm: int
    warm_gain: float
    keep: float
    gain: float
    hidden: int = 0

    @property
    def first(self) -> int:
        """The row of the first value."""
        return max(self.start + self.warm - 1, self.hidden)

    def run(self, v: np.ndarray, at: int, y: float) -> np.ndarray:
        """y in each row of a chunk that begins in row ``at`` of the series."""
        begin, steady = (int(np.clip(row - at, 0, len(v))) for row in (self.start, self.start + self.warm))
        out = np.full(len(v), y, dtype=float)
        out[begin:steady] += np.cumsum(self.warm_gain * v[begin:steady])
        if steady:
            y = out[steady - 1]
        out[steady:] = decayed(self.gain * v[steady:], self.keep, y)
        return out


def decayed(x: np.ndarray, keep: float, y: float) -> np.ndarray:
    """``y = keep * y + x`` along x.  Rows are scaled to one running sum, in blocks
    short enough for the scale to stay in range; terms only fade, so no digits are
    lost."""
    if keep <= 0:
        return x
    block = len(x) if keep == 1 else max(1, int(400 / -np.log2(keep)))
    out = np.empty(len(x))
    for k in range(0, len(x), max(block, 1)):
        part = x[k : k + block]
        scale = keep ** np.arange(1, len(part) + 1)
        out[k : k + block] = scale * (y + np.cumsum(part / scale))
        y = out[k + len(part) - 1]
    return out


def ema(source: str | Mapping[str, float], n: int, start: int = 0, k: float | None = None) -> Smoother:
    """Exponential average, seeded with the mean of its first n values."""
    k = 2.0 / (n + 1) if k is None else k
    return Smoother(source, start, n, 1.0 / n, 1.0 - k, k)


def wilder(source: str, n: int, start: int = 0) -> Smoother:
    return ema(source, n, start, 1.0 / n)


def wilder_sum(source: str, n: int, start: int = 0) -> Smoother:
    """Seeded with the sum of n - 1 values, then ``y = y - y / n + v``."""
    return Smoother(source, start, n - 1, 1.0, 1.0 - 1.0 / n, 1.0)


def running_sum(source: str, start: int = 0) -> Smoother:
    return Smoother(source, start, 1, 1.0, 1.0, 1.0)


def chain(source: str, n: int, depth: int, name: str, start: int = 0) -> dict[str, Smoother]:
    """An exponential average, the average of that, and so on: name1, name2, ..."""
    return {f"{name}{i + 1}": ema(f"{name}{i}" if i else source, n, start + i * (n - 1)) for i in range(depth)}


def _states(smoothers: Mapping[str, Smoother], values: Arrays, rows: int, at: int, state: np.ndarray) -> Arrays:
    found = dict(values)
    for (name, smoother), y in zip(smoothers.items(), state, strict=True):
        source = smoother.source
        v = found.get(source, np.zeros(rows)) if isinstance(source, str) else reduce(np.add, (w * found[s] for s, w in source.items()))
        found[name] = smoother.run(v, at, y)
    return {name: found[name] for name in smoothers}


def scan(
    df: DataFrame,
    inputs: Sequence[str],
    smoothers: Mapping[str, Smoother],
    outputs: Sequence[str],
    prepare: Callable[[Arrays], Arrays] = lambda a: {k: x[1:] for k, x in a.items()},
    finish: Callable[[Arrays], Arrays] = lambda a: a,
    spec: SeriesSpec = BARS,
    passthrough: Sequence[str] = (),
    chunk_ms: int = CHUNK_MS,
) -> DataFrame:
    """Key, time, ``passthrough`` and the smoothed ``outputs`` of each row.

    ``prepare`` gets the ``inputs`` of a chunk, led by the row before it (NaN for the
    first chunk), and returns the values to smooth, one a row.  ``finish`` gets the
    inputs and all smoothers (NaN before their first value), both led by the row
    before, and returns the outputs, led in the same way.

    A row with a missing input has no outputs and doesn't count for the others.
    """
    keys, ts, size = list(spec.keys), spec.ts, len(smoothers)
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in inputs])
    kept = [c for c in passthrough if c not in inputs]
    rows = df.select(*keys, ts, *inputs, *kept).withColumn("_chunk", F.floor(F.unix_millis(ts) / F.lit(chunk_ms)))
    values = F.array(*[F.col(c).cast("double") for c in inputs])
    chunks = rows.groupBy(*keys, "_chunk").agg(F.count_if(whole).alias("_n"), F.max_by(values, F.when(whole, F.col(ts))).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_at"), F.last("_last", ignorenulls=True).over(before).alias("_before"))

    def opened(part: pd.DataFrame, chunk: pd.Series) -> tuple[pd.DataFrame, Arrays, Arrays]:
        """The chunk's complete rows in order, its inputs led by the row before, and
        the values to smooth."""
        part = part.sort_values(ts, kind="stable")
        part = part[~part[list(inputs)].astype(float).isna().any(axis=1)]
        led = chunk["_before"] if chunk["_before"] is not None else [np.nan] * len(inputs)
        arrays = {c: np.concatenate([[x], part[c].to_numpy(dtype=float)]) for c, x in zip(inputs, led, strict=True)}
        return part, arrays, prepare(arrays)

    def summed_up(part: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        info = chunk.iloc[0]
        part, _, v = opened(part, info)
        ends = [_states(smoothers, v, len(part), info["_at"], np.zeros(size))] + [_states(smoothers, {}, len(part), info["_at"], unit) for unit in np.eye(size)]
        columns = [[y[-1] for y in end.values()] if len(part) else start.tolist() for end, start in zip(ends, [np.zeros(size), *np.eye(size)], strict=True)]
        return chunk.assign(_step=[np.concatenate(columns)])

    def chained(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk, state, starts = chunk.sort_values("_chunk"), np.zeros(size), []
        for step in chunk["_step"]:
            starts.append(state)
            step = np.asarray(step).reshape(size + 1, size)
            state = step[0] + state @ step[1:]
        return chunk.drop(columns="_step").assign(_state=starts)

    def smoothed(part: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        info, every = chunk.iloc[0], part
        part, arrays, v = opened(part, info)
        state = np.asarray(info["_state"], dtype=float)
        found = _states(smoothers, v, len(part), info["_at"], state)
        row = info["_at"] + np.arange(-1, len(part))
        for (name, smoother), y in zip(smoothers.items(), state, strict=True):
            arrays[name] = np.where(row >= smoother.first, np.concatenate([[y], found[name]]), np.nan)
        with np.errstate(invalid="ignore", divide="ignore"):
            done = finish(arrays)
        got = pd.DataFrame({c: np.where(np.isfinite(done[c]), done[c], np.nan)[1:] for c in outputs}, index=part.index)
        return pd.concat([every[[*keys, ts, *passthrough]], got.reindex(every.index)], axis=1)

    by = [*keys, "_chunk"]
    steps = rows.groupBy(*by).cogroup(chunks.groupBy(*by)).applyInPandas(summed_up, StructType([*chunks.schema, StructField("_step", ArrayType(DoubleType()))]))
    starts = steps.groupBy(*keys).applyInPandas(chained, StructType([*chunks.schema, StructField("_state", ArrayType(DoubleType()))]))
    fields = [*df.select(*keys, ts, *passthrough).schema, *[StructField(c, DoubleType()) for c in outputs]]
    return rows.groupBy(*by).cogroup(starts.groupBy(*by)).applyInPandas(smoothed, StructType(fields))

