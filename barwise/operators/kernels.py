"""Per-series kernels: recurrences and whole-series transforms that a window
expression cannot state (a window cannot read its own previous output).

``run_kernel`` prunes the input to the key, the time and the columns the
kernel reads, hash-partitions by the key, and calls a NumPy function once per
series through ``applyInPandas`` (Arrow batches, no per-row Python calls
into the JVM).  Each group is one symbol's series, which grows only with the
time span (a year of minute bars is 525,600 rows), never with the number of
symbols.  The output keeps the key partitioning, so a following window or
aggregate on the same key does not shuffle again.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StructField, StructType

from barwise.operators.series import BARS, SeriesSpec

KernelFn = Callable[[Mapping[str, np.ndarray]], Mapping[str, np.ndarray]]


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by key for work that takes long and little data: by their size
    alone Spark would give most keys to one task."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *keys)


def run_kernel(
    df: DataFrame,
    fn: KernelFn,
    inputs: Sequence[str],
    outputs: Sequence[tuple[str, DataType]],
    spec: SeriesSpec = BARS,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn`` to each series sorted by time.

    ``fn`` receives float64 arrays (NaN for NULL) keyed by input name and
    returns arrays keyed by output name; NaN comes back as NULL.  Integer
    outputs may use NaN for NULL too."""
    keys = list(spec.keys)
    ts = spec.ts
    carry = [c for c in passthrough if c not in inputs]
    in_schema = df.select(*keys, ts, *carry).schema
    fields = [in_schema[c] for c in keys] + [in_schema[ts]] + [in_schema[c] for c in carry]
    fields += [StructField(name, dtype, True) for name, dtype in outputs]
    for c in inputs:
        if c in passthrough:
            fields.append(df.select(c).schema[c])
    schema = StructType(fields)
    out_names = [f.name for f in schema.fields]
    int_outputs = {name for name, dtype in outputs if isinstance(dtype, (IntegerType, LongType))}

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts, kind="stable").reset_index(drop=True)
        arrays = {c: pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in inputs}
        res = fn(arrays)
        out = pdf[keys + [ts] + carry].copy()
        for name, _ in outputs:
            vals = np.asarray(res[name], dtype="float64")
            if name in int_outputs:
                out[name] = pd.array(np.where(np.isnan(vals), 0, vals).astype("int64"), dtype="Int64")
                out.loc[np.isnan(vals), name] = pd.NA
            else:
                out[name] = np.where(np.isfinite(vals), vals, np.nan)
        for c in inputs:
            if c in passthrough:
                out[c] = pdf[c]
        return out[out_names]

    cols = list(dict.fromkeys(keys + [ts] + list(inputs) + carry))
    return df.select(*cols).groupBy(*keys).applyInPandas(apply, schema)


def double_outputs(*names: str) -> list[tuple[str, DataType]]:
    return [(n, DoubleType()) for n in names]
