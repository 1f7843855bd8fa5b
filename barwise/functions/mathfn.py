"""Element-wise maths with explicit domains: a NULL input, a result outside
the function's domain, or a non-finite result gives NULL, never an error.
All are Catalyst built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.guards import col, finite, safe_div

_BIG = 2.0**52  # beyond this every double is already an integer


def _round_to_double(fn, x: Column) -> Column:
    return F.when(F.abs(x) >= F.lit(_BIG), x).otherwise(fn(x).cast("double"))


def unary_columns(x: str | Column) -> dict[str, Column]:
    v = finite(col(x))
    in_unit = (v >= -1) & (v <= 1)
    return {
        "acos": F.when(in_unit, F.acos(v)),
        "asin": F.when(in_unit, F.asin(v)),
        "atan": F.atan(v),
        "cos": finite(F.cos(v)),
        "sin": finite(F.sin(v)),
        "tan": finite(F.tan(v)),
        "cosh": finite(F.cosh(v)),
        "sinh": finite(F.sinh(v)),
        "tanh": F.tanh(v),
        "ceil": _round_to_double(F.ceil, v),
        "floor": _round_to_double(F.floor, v),
        "exp": finite(F.exp(v)),
        "ln": F.when(v > 0, finite(F.ln(v))),
        "log10": F.when(v > 0, finite(F.log10(v))),
        "sqrt": F.when(v >= 0, F.sqrt(v)),
    }


def binary_columns(a: str | Column, b: str | Column) -> dict[str, Column]:
    x, y = col(a), col(b)
    return {
        "add": finite(x + y),
        "sub": finite(x - y),
        "mult": finite(x * y),
        "div": safe_div(x, y),
    }


def vector_math_columns(a: str, b: str, x: str) -> dict[str, Column]:
    out = binary_columns(a, b)
    out.update(unary_columns(x))
    return out
