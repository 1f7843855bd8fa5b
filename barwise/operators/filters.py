"""Zero-phase filters over series of any length, chunk by chunk and still exact.

A filter's state after a chunk of n rows is ``step ** n @ state`` plus what the
chunk alone adds.  So chunks are summed up on their own, a series' small summaries
are chained, and every chunk is then filtered from its true start: once forward in
time, once backward.  No task holds more than one chunk's rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from barwise.config import checkpoint_root
from barwise.operators.scan import CHUNK_MS
from barwise.operators.series import BARS, SeriesSpec
from barwise.operators.signal import padding, sos_filter, sos_steady_state

NUMBERS = ArrayType(DoubleType())


def state_step(sos: np.ndarray) -> np.ndarray:
    """The matrix that takes a filter's flat state one row on when the input is 0."""
    units = np.eye(2 * len(sos)).reshape(-1, len(sos), 2)
    return np.stack([sos_filter(sos, np.zeros(1), unit)[1].ravel() for unit in units], axis=1)


def zero_phase_columns(df: DataFrame, x: str, filters: Mapping[str, np.ndarray], spec: SeriesSpec = BARS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Key, time and ``x`` filtered forward and backward by each of ``filters``
    (second-order sections by output name), as ``signal.zero_phase`` defines it.

    A series that holds a missing value, or is too short for a filter's padding, gives
    NULL.
    """
    checkpoint_root(df.sparkSession)
    keys, ts, names = list(spec.keys), spec.ts, list(filters)
    by = [*keys, "_chunk"]
    rows = df.select(*keys, ts, F.col(x).cast("double").alias("_x"), F.floor(F.unix_millis(ts) / F.lit(chunk_ms)).alias("_chunk"))
    steps = {name: state_step(sos) for name, sos in filters.items()}
    ends = np.cumsum([2 * len(sos) for sos in filters.values()])
    edge = max(map(padding, filters.values())) + 1

    def split(flat: list[float]) -> dict[str, np.ndarray]:
        parts = np.split(np.asarray(flat, dtype=float), ends[:-1])
        return {name: part.reshape(-1, 2) for name, part in zip(names, parts, strict=True)}

    def joined(states: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([states[name].ravel() for name in names])

    def moved(state: Mapping[str, np.ndarray], n: int, added: list[float]) -> dict[str, np.ndarray]:
        own = split(added)
        return {name: (np.linalg.matrix_power(steps[name], n) @ state[name].ravel()).reshape(-1, 2) + own[name] for name in names}

    def summed_up(part: pd.DataFrame) -> pd.DataFrame:
        v = part.sort_values(ts, kind="stable")["_x"].to_numpy(dtype=float)
        added = joined({name: sos_filter(sos, v, np.zeros((len(sos), 2)))[1] for name, sos in filters.items()})
        return part[by].head(1).assign(_n=len(v), _head=[v[:edge]], _tail=[v[-edge:]], _added=[added])

    def forward_starts(chunks: pd.DataFrame) -> pd.DataFrame:
        """Each chunk's state before it, and the series' state when it turns back."""
        chunks = chunks.sort_values("_chunk")
        first, last = np.concatenate(chunks["_head"].tolist())[:edge], np.concatenate(chunks["_tail"].tolist())[-edge:]
        total, known = chunks["_n"].sum(), np.isfinite(np.concatenate(chunks["_added"].tolist())).all()
        state, usable = {}, {}
        for name, sos in filters.items():
            pad = padding(sos)
            usable[name] = known and total > pad
            before = 2 * first[0] - first[pad:0:-1] if usable[name] else np.zeros(1)
            state[name] = sos_filter(sos, before, sos_steady_state(sos) * before[0])[1] if usable[name] else np.full((len(sos), 2), np.nan)
        starts = []
        for n, added in zip(chunks["_n"], chunks["_added"], strict=True):
            starts.append(joined(state))
            state = moved(state, n, added)
        turned = {}
        for name, sos in filters.items():
            after = 2 * last[-1] - last[-2 : -padding(sos) - 2 : -1] if usable[name] else np.zeros(1)
            y = sos_filter(sos, after, state[name])[0]
            turned[name] = sos_filter(sos, y[::-1], sos_steady_state(sos) * y[-1])[1]
        return chunks[by].assign(_start=starts, _turned=[joined(turned)] * len(chunks))

    def forward(part: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        """Filtered rows; the chunk's last row also holds its summary for the way back."""
        part = part.sort_values(ts, kind="stable")
        start, added = split(chunk["_start"].iloc[0]), {}
        for name, sos in filters.items():
            y = sos_filter(sos, part["_x"].to_numpy(dtype=float), start[name])[0]
            part[name], added[name] = y, sos_filter(sos, y[::-1], np.zeros((len(sos), 2)))[1]
        none = [None] * (len(part) - 1)
        return part.drop(columns="_x").assign(_n=len(part), _added=[*none, joined(added)], _turned=[*none, chunk["_turned"].iloc[0]])

    def backward_starts(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("_chunk", ascending=False)
        state, starts = split(chunks["_turned"].iloc[0]), []
        for n, added in zip(chunks["_n"], chunks["_added"], strict=True):
            starts.append(joined(state))
            state = moved(state, n, added)
        return chunks[by].assign(_start=starts)

    def backward(part: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(ts, kind="stable")
        start = split(chunk["_start"].iloc[0])
        for name, sos in filters.items():
            y = sos_filter(sos, part[name].to_numpy(dtype=float)[::-1], start[name])[0][::-1]
            part[name] = np.where(np.isfinite(y), y, np.nan)
        return part[[*keys, ts, *names]]

    def schema(like: list[str], **more) -> StructType:
        return StructType([*rows.select(*like).schema, *[StructField(name, kind) for name, kind in more.items()]])

    doubles = dict.fromkeys(names, DoubleType())
    chunks = rows.groupBy(*by).applyInPandas(summed_up, schema(by, _n=LongType(), _head=NUMBERS, _tail=NUMBERS, _added=NUMBERS))
    starts = chunks.groupBy(*keys).applyInPandas(forward_starts, schema(by, _start=NUMBERS, _turned=NUMBERS))
    there = rows.groupBy(*by).cogroup(starts.groupBy(*by)).applyInPandas(forward, schema([*keys, ts, "_chunk"], **doubles, _n=LongType(), _added=NUMBERS, _turned=NUMBERS)).checkpoint()
    turns = there.where(F.col("_added").isNotNull()).select(*by, "_n", "_added", "_turned")
    back = turns.groupBy(*keys).applyInPandas(backward_starts, schema(by, _start=NUMBERS))
    return there.select(*by, ts, *names).groupBy(*by).cogroup(back.groupBy(*by)).applyInPandas(backward, schema([*keys, ts], **doubles))
