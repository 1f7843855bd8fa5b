"""Candlestick pattern rules as Spark column expressions.

Notation: a digit is the number of rows back (``C1`` is the previous close).
For a candle: ``B = |C - O|``, ``top = max(O, C)``, ``bot = min(O, C)``,
upper shadow ``US = H - top``, lower shadow ``LS = bot - L``, range
``HL = H - L``; colour ``col`` is 1 for ``C >= O`` (white) and -1 (black)
otherwise.  ``bodyUp(a, b)`` is ``bot_a > top_b``, ``bodyDown(a, b)`` is
``top_a < bot_b``; ``gapUp(a, b)`` is ``L_a > H_b`` and ``gapDown(a, b)`` is
``H_a < L_b``.

A threshold such as BodyLong for candle k is a factor times the mean of a
range over the ``period`` rows before candle k (or the candle's own range
when the period is 0).  The defaults below are the usual candle settings;
they can be overridden per call.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candle settings: name -> (range measured, period in rows, factor).
# Ranges: "body" = B, "hl" = H - L, "shadows" = (US + LS) / 2.
SETTINGS = {
    "BodyLong": ("body", 10, 1.0),
    "BodyVeryLong": ("body", 10, 3.0),
    "BodyShort": ("body", 10, 1.0),
    "BodyDoji": ("hl", 10, 0.1),
    "ShadowLong": ("body", 0, 1.0),
    "ShadowVeryLong": ("body", 0, 2.0),
    "ShadowShort": ("shadows", 10, 1.0),
    "ShadowVeryShort": ("hl", 10, 0.1),
    "Near": ("hl", 5, 0.2),
    "Far": ("hl", 5, 0.6),
    "Equal": ("hl", 5, 0.05),
}

MAX_BACK = 4  # patterns look at most four candles back


def range_expr(kind: str) -> Column:
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    if kind == "body":
        return F.abs(c - o)
    if kind == "hl":
        return h - l
    if kind == "shadows":
        top, bot = F.greatest(o, c), F.least(o, c)
        return ((h - top) + (bot - l)) / 2
    raise ValueError(kind)


def average_columns(settings=SETTINGS) -> dict[str, Column]:
    """Trailing means over the rows before each candle, one column per
    (range, period) in use; to be evaluated over the series window."""
    return {f"_avg_{kind}_{period}": range_expr(kind) for kind, period, _ in settings.values() if period > 0}


def part_columns(settings=SETTINGS, back: int = MAX_BACK) -> dict[str, Column]:
    """Body, top, bottom, shadows, range, colour and every threshold for
    candles 0..back, computed once from the lagged prices ``o{k}``, ``h{k}``,
    ``l{k}``, ``c{k}`` and lagged trailing means ``_t_{range}_{period}_{k}``."""
    out: dict[str, Column] = {}
    for k in range(back + 1):
        o, h, l, c = F.col(f"o{k}"), F.col(f"h{k}"), F.col(f"l{k}"), F.col(f"c{k}")
        top, bot = F.greatest(o, c), F.least(o, c)
        out[f"b{k}"] = F.abs(c - o)
        out[f"top{k}"] = top
        out[f"bot{k}"] = bot
        out[f"us{k}"] = h - top
        out[f"ls{k}"] = bot - l
        out[f"hl{k}"] = h - l
        out[f"col{k}"] = F.when(c >= o, F.lit(1)).otherwise(F.lit(-1))
    for name, (kind, period, factor) in settings.items():
        for k in range(back + 1):
            if period == 0:
                o, h, l, c = F.col(f"o{k}"), F.col(f"h{k}"), F.col(f"l{k}"), F.col(f"c{k}")
                top, bot = F.greatest(o, c), F.least(o, c)
                own = {"body": F.abs(c - o), "hl": h - l, "shadows": ((h - top) + (bot - l)) / 2}[kind]
                out[f"T_{name}_{k}"] = F.lit(factor) * own
            else:
                out[f"T_{name}_{k}"] = F.lit(factor) * F.col(f"_t_{kind}_{period}_{k}")
    return out


class Candles:
    """Accessors for the candle parts and thresholds of the frame built by
    ``operators.candles.candle_frame``."""

    def __init__(self, settings=SETTINGS):
        self.settings = settings

    def O(self, k):
        return F.col(f"o{k}")

    def H(self, k):
        return F.col(f"h{k}")

    def L(self, k):
        return F.col(f"l{k}")

    def C(self, k):
        return F.col(f"c{k}")

    def B(self, k):
        return F.col(f"b{k}")

    def top(self, k):
        return F.col(f"top{k}")

    def bot(self, k):
        return F.col(f"bot{k}")

    def US(self, k):
        return F.col(f"us{k}")

    def LS(self, k):
        return F.col(f"ls{k}")

    def HL(self, k):
        return F.col(f"hl{k}")

    def col(self, k):
        return F.col(f"col{k}")

    def white(self, k):
        return F.col(f"col{k}") == 1

    def black(self, k):
        return F.col(f"col{k}") == -1

    def body_up(self, a, b):
        return self.bot(a) > self.top(b)

    def body_down(self, a, b):
        return self.top(a) < self.bot(b)

    def gap_up(self, a, b):
        return self.L(a) > self.H(b)

    def gap_down(self, a, b):
        return self.H(a) < self.L(b)

    def T(self, name, k):
        return F.col(f"T_{name}_{k}")


@dataclass(frozen=True)
class Pattern:
    name: str
    bars: int  # candles in the pattern
    lookback: int
    rule: Callable[[Candles], Column]
    result: Callable[[Candles], Column]


def _all(*conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(*conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _const(v):
    return lambda c: F.lit(v)


PEN_03 = 0.3
PEN_05 = 0.5


def _patterns() -> list[Pattern]:
    P = []

    def add(name, bars, lookback, rule, result):
        P.append(Pattern(name, bars, lookback, rule, result))

    add("CDL2CROWS", 3, 12, lambda c: _all(c.white(2), c.B(2) > c.T("BodyLong", 2), c.black(1), c.body_up(1, 2), c.black(0),
        c.O(0) < c.O(1), c.O(0) > c.C(1), c.C(0) > c.O(2), c.C(0) < c.C(2)), _const(-100))
    add("CDL3BLACKCROWS", 3, 13, lambda c: _all(c.white(3), c.black(2), c.LS(2) < c.T("ShadowVeryShort", 2), c.black(1),
        c.LS(1) < c.T("ShadowVeryShort", 1), c.black(0), c.LS(0) < c.T("ShadowVeryShort", 0), c.O(1) < c.O(2), c.O(1) > c.C(2),
        c.O(0) < c.O(1), c.O(0) > c.C(1), c.H(3) > c.C(2), c.C(2) > c.C(1), c.C(1) > c.C(0)), _const(-100))
    add("CDL3INSIDE", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.B(1) <= c.T("BodyShort", 1), c.top(1) < c.top(2),
        c.bot(1) > c.bot(2), _any(_all(c.white(2), c.black(0), c.C(0) < c.O(2)), _all(c.black(2), c.white(0), c.C(0) > c.O(2)))),
        lambda c: -c.col(2) * 100)
    add("CDL3LINESTRIKE", 3, 8, lambda c: _all(c.col(3) == c.col(2), c.col(2) == c.col(1), c.col(0) == -c.col(1),
        c.O(2) >= c.bot(3) - c.T("Near", 3), c.O(2) <= c.top(3) + c.T("Near", 3),
        c.O(1) >= c.bot(2) - c.T("Near", 2), c.O(1) <= c.top(2) + c.T("Near", 2),
        _any(_all(c.white(1), c.C(1) > c.C(2), c.C(2) > c.C(3), c.O(0) > c.C(1), c.C(0) < c.O(3)),
             _all(c.black(1), c.C(1) < c.C(2), c.C(2) < c.C(3), c.O(0) < c.C(1), c.C(0) > c.O(3)))),
        lambda c: c.col(1) * 100)
    add("CDL3OUTSIDE", 3, 3, lambda c: _any(_all(c.white(1), c.black(2), c.C(1) > c.O(2), c.O(1) < c.C(2), c.C(0) > c.C(1)),
        _all(c.black(1), c.white(2), c.O(1) > c.C(2), c.C(1) < c.O(2), c.C(0) < c.C(1))), lambda c: c.col(1) * 100)
    add("CDL3STARSINSOUTH", 3, 12, lambda c: _all(c.black(2), c.black(1), c.black(0), c.B(2) > c.T("BodyLong", 2),
        c.LS(2) > c.T("ShadowLong", 2), c.B(1) < c.B(2), c.O(1) > c.C(2), c.O(1) <= c.H(2), c.L(1) < c.C(2), c.L(1) >= c.L(2),
        c.LS(1) > c.T("ShadowVeryShort", 1), c.B(0) < c.T("BodyShort", 0), c.LS(0) < c.T("ShadowVeryShort", 0),
        c.US(0) < c.T("ShadowVeryShort", 0), c.L(0) > c.L(1), c.H(0) < c.H(1)), _const(100))
    add("CDL3WHITESOLDIERS", 3, 12, lambda c: _all(c.white(2), c.US(2) < c.T("ShadowVeryShort", 2), c.white(1),
        c.US(1) < c.T("ShadowVeryShort", 1), c.white(0), c.US(0) < c.T("ShadowVeryShort", 0), c.C(0) > c.C(1), c.C(1) > c.C(2),
        c.O(1) > c.O(2), c.O(1) <= c.C(2) + c.T("Near", 2), c.O(0) > c.O(1), c.O(0) <= c.C(1) + c.T("Near", 1),
        c.B(1) > c.B(2) - c.T("Far", 2), c.B(0) > c.B(1) - c.T("Far", 1), c.B(0) > c.T("BodyShort", 0)), _const(100))
    add("CDLABANDONEDBABY", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.B(1) <= c.T("BodyDoji", 1),
        c.B(0) > c.T("BodyShort", 0), _any(
            _all(c.white(2), c.black(0), c.C(0) < c.C(2) - c.B(2) * PEN_03, c.gap_up(1, 2), c.gap_down(0, 1)),
            _all(c.black(2), c.white(0), c.C(0) > c.C(2) + c.B(2) * PEN_03, c.gap_down(1, 2), c.gap_up(0, 1)))),
        lambda c: c.col(0) * 100)
    add("CDLADVANCEBLOCK", 3, 12, lambda c: _all(c.white(2), c.white(1), c.white(0), c.C(0) > c.C(1), c.C(1) > c.C(2),
        c.O(1) > c.O(2), c.O(1) <= c.C(2) + c.T("Near", 2), c.O(0) > c.O(1), c.O(0) <= c.C(1) + c.T("Near", 1),
        c.B(2) > c.T("BodyLong", 2), c.US(2) < c.T("ShadowShort", 2), _any(
            _all(c.B(1) < c.B(2) - c.T("Far", 2), c.B(0) < c.B(1) + c.T("Near", 1)),
            c.B(0) < c.B(1) - c.T("Far", 1),
            _all(c.B(0) < c.B(1), c.B(1) < c.B(2), _any(c.US(0) > c.T("ShadowShort", 0), c.US(1) > c.T("ShadowShort", 1))),
            _all(c.B(0) < c.B(1), c.US(0) > c.T("ShadowLong", 0)))), _const(-100))
    add("CDLBELTHOLD", 1, 10, lambda c: _all(c.B(0) > c.T("BodyLong", 0), _any(
        _all(c.white(0), c.LS(0) < c.T("ShadowVeryShort", 0)), _all(c.black(0), c.US(0) < c.T("ShadowVeryShort", 0)))),
        lambda c: c.col(0) * 100)
    add("CDLBREAKAWAY", 5, 14, lambda c: _all(c.B(4) > c.T("BodyLong", 4), c.col(4) == c.col(3), c.col(3) == c.col(1),
        c.col(1) == -c.col(0), _any(
            _all(c.black(4), c.body_down(3, 4), c.H(2) < c.H(3), c.L(2) < c.L(3), c.H(1) < c.H(2), c.L(1) < c.L(2),
                 c.C(0) > c.O(3), c.C(0) < c.C(4)),
            _all(c.white(4), c.body_up(3, 4), c.H(2) > c.H(3), c.L(2) > c.L(3), c.H(1) > c.H(2), c.L(1) > c.L(2),
                 c.C(0) < c.O(3), c.C(0) > c.C(4)))), lambda c: c.col(0) * 100)
    add("CDLCLOSINGMARUBOZU", 1, 10, lambda c: _all(c.B(0) > c.T("BodyLong", 0), _any(
        _all(c.white(0), c.US(0) < c.T("ShadowVeryShort", 0)), _all(c.black(0), c.LS(0) < c.T("ShadowVeryShort", 0)))),
        lambda c: c.col(0) * 100)
    add("CDLCONCEALBABYSWALL", 4, 13, lambda c: _all(c.black(3), c.black(2), c.black(1), c.black(0),
        c.LS(3) < c.T("ShadowVeryShort", 3), c.US(3) < c.T("ShadowVeryShort", 3), c.LS(2) < c.T("ShadowVeryShort", 2),
        c.US(2) < c.T("ShadowVeryShort", 2), c.body_down(1, 2), c.US(1) > c.T("ShadowVeryShort", 1), c.H(1) > c.C(2),
        c.H(0) > c.H(1), c.L(0) < c.L(1)), _const(100))
    add("CDLCOUNTERATTACK", 2, 11, lambda c: _all(c.col(1) == -c.col(0), c.B(1) > c.T("BodyLong", 1), c.B(0) > c.T("BodyLong", 0),
        c.C(0) <= c.C(1) + c.T("Equal", 1), c.C(0) >= c.C(1) - c.T("Equal", 1)), lambda c: c.col(0) * 100)
    add("CDLDARKCLOUDCOVER", 2, 11, lambda c: _all(c.white(1), c.B(1) > c.T("BodyLong", 1), c.black(0), c.O(0) > c.H(1),
        c.C(0) > c.O(1), c.C(0) < c.C(1) - c.B(1) * PEN_05), _const(-100))
    add("CDLDOJI", 1, 10, lambda c: c.B(0) <= c.T("BodyDoji", 0), _const(100))
    add("CDLDOJISTAR", 2, 11, lambda c: _all(c.B(1) > c.T("BodyLong", 1), c.B(0) <= c.T("BodyDoji", 0),
        _any(_all(c.white(1), c.body_up(0, 1)), _all(c.black(1), c.body_down(0, 1)))), lambda c: -c.col(1) * 100)
    add("CDLDRAGONFLYDOJI", 1, 10, lambda c: _all(c.B(0) <= c.T("BodyDoji", 0), c.US(0) < c.T("ShadowVeryShort", 0),
        c.LS(0) > c.T("ShadowVeryShort", 0)), _const(100))
    add("CDLENGULFING", 2, 2, lambda c: _any(_all(c.white(0), c.black(1), c.C(0) > c.O(1), c.O(0) < c.C(1)),
        _all(c.black(0), c.white(1), c.O(0) > c.C(1), c.C(0) < c.O(1))), lambda c: c.col(0) * 100)
    add("CDLEVENINGDOJISTAR", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.white(2), c.B(1) <= c.T("BodyDoji", 1),
        c.body_up(1, 2), c.B(0) > c.T("BodyShort", 0), c.black(0), c.C(0) < c.C(2) - c.B(2) * PEN_03), _const(-100))
    add("CDLEVENINGSTAR", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.white(2), c.B(1) <= c.T("BodyShort", 1),
        c.body_up(1, 2), c.B(0) > c.T("BodyShort", 0), c.black(0), c.C(0) < c.C(2) - c.B(2) * PEN_03), _const(-100))
    add("CDLGAPSIDESIDEWHITE", 3, 7, lambda c: _all(_any(_all(c.body_up(1, 2), c.body_up(0, 2)), _all(c.body_down(1, 2), c.body_down(0, 2))),
        c.white(1), c.white(0), c.B(0) >= c.B(1) - c.T("Near", 1), c.B(0) <= c.B(1) + c.T("Near", 1),
        c.O(0) >= c.O(1) - c.T("Equal", 1), c.O(0) <= c.O(1) + c.T("Equal", 1)),
        lambda c: F.when(c.body_up(1, 2), F.lit(100)).otherwise(F.lit(-100)))
    add("CDLGRAVESTONEDOJI", 1, 10, lambda c: _all(c.B(0) <= c.T("BodyDoji", 0), c.LS(0) < c.T("ShadowVeryShort", 0),
        c.US(0) > c.T("ShadowVeryShort", 0)), _const(100))
    add("CDLHAMMER", 1, 11, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.LS(0) > c.T("ShadowLong", 0),
        c.US(0) < c.T("ShadowVeryShort", 0), c.bot(0) <= c.L(1) + c.T("Near", 1)), _const(100))
    add("CDLHANGINGMAN", 1, 11, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.LS(0) > c.T("ShadowLong", 0),
        c.US(0) < c.T("ShadowVeryShort", 0), c.bot(0) >= c.H(1) - c.T("Near", 1)), _const(-100))
    add("CDLHARAMI", 2, 11, lambda c: _all(c.B(1) > c.T("BodyLong", 1), c.B(0) <= c.T("BodyShort", 0), c.top(0) < c.top(1),
        c.bot(0) > c.bot(1)), lambda c: -c.col(1) * 100)
    add("CDLHARAMICROSS", 2, 11, lambda c: _all(c.B(1) > c.T("BodyLong", 1), c.B(0) <= c.T("BodyDoji", 0), c.top(0) < c.top(1),
        c.bot(0) > c.bot(1)), lambda c: -c.col(1) * 100)
    add("CDLHIGHWAVE", 1, 10, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.US(0) > c.T("ShadowVeryLong", 0),
        c.LS(0) > c.T("ShadowVeryLong", 0)), lambda c: c.col(0) * 100)
    add("CDLHOMINGPIGEON", 2, 11, lambda c: _all(c.black(1), c.black(0), c.B(1) > c.T("BodyLong", 1), c.B(0) <= c.T("BodyShort", 0),
        c.O(0) < c.O(1), c.C(0) > c.C(1)), _const(100))
    add("CDLIDENTICAL3CROWS", 3, 12, lambda c: _all(c.black(2), c.LS(2) < c.T("ShadowVeryShort", 2), c.black(1),
        c.LS(1) < c.T("ShadowVeryShort", 1), c.black(0), c.LS(0) < c.T("ShadowVeryShort", 0), c.C(2) > c.C(1), c.C(1) > c.C(0),
        c.O(1) <= c.C(2) + c.T("Equal", 2), c.O(1) >= c.C(2) - c.T("Equal", 2), c.O(0) <= c.C(1) + c.T("Equal", 1),
        c.O(0) >= c.C(1) - c.T("Equal", 1)), _const(-100))
    add("CDLINNECK", 2, 11, lambda c: _all(c.black(1), c.B(1) > c.T("BodyLong", 1), c.white(0), c.O(0) < c.L(1),
        c.C(0) <= c.C(1) + c.T("Equal", 1), c.C(0) >= c.C(1)), _const(-100))
    add("CDLINVERTEDHAMMER", 1, 11, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.US(0) > c.T("ShadowLong", 0),
        c.LS(0) < c.T("ShadowVeryShort", 0), c.body_down(0, 1)), _const(100))
    def kicking(c):
        return _all(c.col(1) == -c.col(0), c.B(1) > c.T("BodyLong", 1), c.US(1) < c.T("ShadowVeryShort", 1),
                    c.LS(1) < c.T("ShadowVeryShort", 1), c.B(0) > c.T("BodyLong", 0), c.US(0) < c.T("ShadowVeryShort", 0),
                    c.LS(0) < c.T("ShadowVeryShort", 0),
                    _any(_all(c.black(1), c.gap_up(0, 1)), _all(c.white(1), c.gap_down(0, 1))))

    add("CDLKICKING", 2, 11, kicking, lambda c: c.col(0) * 100)
    add("CDLKICKINGBYLENGTH", 2, 11, kicking, lambda c: F.when(c.B(0) > c.B(1), c.col(0)).otherwise(c.col(1)) * 100)
    add("CDLLADDERBOTTOM", 5, 14, lambda c: _all(c.black(4), c.black(3), c.black(2), c.O(4) > c.O(3), c.O(3) > c.O(2),
        c.C(4) > c.C(3), c.C(3) > c.C(2), c.black(1), c.US(1) > c.T("ShadowVeryShort", 1), c.white(0), c.O(0) > c.O(1),
        c.C(0) > c.H(1)), _const(100))
    add("CDLLONGLEGGEDDOJI", 1, 10, lambda c: _all(c.B(0) <= c.T("BodyDoji", 0), _any(c.LS(0) > c.T("ShadowLong", 0),
        c.US(0) > c.T("ShadowLong", 0))), _const(100))
    add("CDLLONGLINE", 1, 10, lambda c: _all(c.B(0) > c.T("BodyLong", 0), c.US(0) < c.T("ShadowShort", 0),
        c.LS(0) < c.T("ShadowShort", 0)), lambda c: c.col(0) * 100)
    add("CDLMARUBOZU", 1, 10, lambda c: _all(c.B(0) > c.T("BodyLong", 0), c.US(0) < c.T("ShadowVeryShort", 0),
        c.LS(0) < c.T("ShadowVeryShort", 0)), lambda c: c.col(0) * 100)
    add("CDLMATCHINGLOW", 2, 6, lambda c: _all(c.black(1), c.black(0), c.C(0) <= c.C(1) + c.T("Equal", 1),
        c.C(0) >= c.C(1) - c.T("Equal", 1)), _const(100))
    add("CDLMATHOLD", 5, 14, lambda c: _all(c.B(4) > c.T("BodyLong", 4), c.B(3) < c.T("BodyShort", 3), c.B(2) < c.T("BodyShort", 2),
        c.B(1) < c.T("BodyShort", 1), c.white(4), c.black(3), c.white(0), c.body_up(3, 4), c.bot(2) < c.C(4), c.bot(1) < c.C(4),
        c.bot(2) > c.C(4) - c.B(4) * PEN_05, c.bot(1) > c.C(4) - c.B(4) * PEN_05, c.top(2) < c.O(3), c.top(1) < c.top(2),
        c.O(0) > c.C(1), c.C(0) > F.greatest(c.H(3), c.H(2), c.H(1))), _const(100))
    add("CDLMORNINGDOJISTAR", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.black(2), c.B(1) <= c.T("BodyDoji", 1),
        c.body_down(1, 2), c.B(0) > c.T("BodyShort", 0), c.white(0), c.C(0) > c.C(2) + c.B(2) * PEN_03), _const(100))
    add("CDLMORNINGSTAR", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.black(2), c.B(1) <= c.T("BodyShort", 1),
        c.body_down(1, 2), c.B(0) > c.T("BodyShort", 0), c.white(0), c.C(0) > c.C(2) + c.B(2) * PEN_03), _const(100))
    add("CDLONNECK", 2, 11, lambda c: _all(c.black(1), c.B(1) > c.T("BodyLong", 1), c.white(0), c.O(0) < c.L(1),
        c.C(0) <= c.L(1) + c.T("Equal", 1), c.C(0) >= c.L(1) - c.T("Equal", 1)), _const(-100))
    add("CDLPIERCING", 2, 11, lambda c: _all(c.black(1), c.B(1) > c.T("BodyLong", 1), c.white(0), c.B(0) > c.T("BodyLong", 0),
        c.O(0) < c.L(1), c.C(0) < c.O(1), c.C(0) > c.C(1) + c.B(1) * 0.5), _const(100))
    add("CDLRICKSHAWMAN", 1, 10, lambda c: _all(c.B(0) <= c.T("BodyDoji", 0), c.LS(0) > c.T("ShadowLong", 0),
        c.US(0) > c.T("ShadowLong", 0), c.bot(0) <= c.L(0) + c.HL(0) / 2 + c.T("Near", 0),
        c.top(0) >= c.L(0) + c.HL(0) / 2 - c.T("Near", 0)), _const(100))
    add("CDLRISEFALL3METHODS", 5, 14, lambda c: _all(c.B(4) > c.T("BodyLong", 4), c.B(3) < c.T("BodyShort", 3),
        c.B(2) < c.T("BodyShort", 2), c.B(1) < c.T("BodyShort", 1), c.B(0) > c.T("BodyLong", 0), c.col(4) == -c.col(3),
        c.col(3) == c.col(2), c.col(2) == c.col(1), c.col(1) == -c.col(0), c.bot(3) < c.H(4), c.top(3) > c.L(4),
        c.bot(2) < c.H(4), c.top(2) > c.L(4), c.bot(1) < c.H(4), c.top(1) > c.L(4), c.C(2) * c.col(4) < c.C(3) * c.col(4),
        c.C(1) * c.col(4) < c.C(2) * c.col(4), c.O(0) * c.col(4) > c.C(1) * c.col(4), c.C(0) * c.col(4) > c.C(4) * c.col(4)),
        lambda c: c.col(4) * 100)
    add("CDLSEPARATINGLINES", 2, 11, lambda c: _all(c.col(1) == -c.col(0), c.O(0) <= c.O(1) + c.T("Equal", 1),
        c.O(0) >= c.O(1) - c.T("Equal", 1), c.B(0) > c.T("BodyLong", 0), _any(
            _all(c.white(0), c.LS(0) < c.T("ShadowVeryShort", 0)), _all(c.black(0), c.US(0) < c.T("ShadowVeryShort", 0)))),
        lambda c: c.col(0) * 100)
    add("CDLSHOOTINGSTAR", 1, 11, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.US(0) > c.T("ShadowLong", 0),
        c.LS(0) < c.T("ShadowVeryShort", 0), c.body_up(0, 1)), _const(-100))
    add("CDLSHORTLINE", 1, 10, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.US(0) < c.T("ShadowShort", 0),
        c.LS(0) < c.T("ShadowShort", 0)), lambda c: c.col(0) * 100)
    add("CDLSPINNINGTOP", 1, 10, lambda c: _all(c.B(0) < c.T("BodyShort", 0), c.US(0) > c.B(0), c.LS(0) > c.B(0)),
        lambda c: c.col(0) * 100)
    add("CDLSTALLEDPATTERN", 3, 12, lambda c: _all(c.white(2), c.white(1), c.white(0), c.C(0) > c.C(1), c.C(1) > c.C(2),
        c.B(2) > c.T("BodyLong", 2), c.B(1) > c.T("BodyLong", 1), c.US(1) < c.T("ShadowVeryShort", 1), c.O(1) > c.O(2),
        c.O(1) <= c.C(2) + c.T("Near", 2), c.B(0) < c.T("BodyShort", 0), c.O(0) >= c.C(1) - c.B(0) - c.T("Near", 1)),
        _const(-100))
    add("CDLSTICKSANDWICH", 3, 7, lambda c: _all(c.black(2), c.white(1), c.black(0), c.L(1) > c.C(2),
        c.C(0) <= c.C(2) + c.T("Equal", 2), c.C(0) >= c.C(2) - c.T("Equal", 2)), _const(100))
    add("CDLTAKURI", 1, 10, lambda c: _all(c.B(0) <= c.T("BodyDoji", 0), c.US(0) < c.T("ShadowVeryShort", 0),
        c.LS(0) > c.T("ShadowVeryLong", 0)), _const(100))
    add("CDLTASUKIGAP", 3, 7, lambda c: _any(
        _all(c.body_up(1, 2), c.white(1), c.black(0), c.O(0) < c.C(1), c.O(0) > c.O(1), c.C(0) < c.O(1), c.C(0) > c.top(2),
             F.abs(c.B(1) - c.B(0)) < c.T("Near", 1)),
        _all(c.body_down(1, 2), c.black(1), c.white(0), c.O(0) < c.O(1), c.O(0) > c.C(1), c.C(0) > c.O(1), c.C(0) < c.bot(2),
             F.abs(c.B(1) - c.B(0)) < c.T("Near", 1))), lambda c: c.col(1) * 100)
    add("CDLTHRUSTING", 2, 11, lambda c: _all(c.black(1), c.B(1) > c.T("BodyLong", 1), c.white(0), c.O(0) < c.L(1),
        c.C(0) > c.C(1) + c.T("Equal", 1), c.C(0) <= c.C(1) + c.B(1) * 0.5), _const(-100))
    def tristar_base(c):
        return _all(c.B(2) <= c.T("BodyDoji", 2), c.B(1) <= c.T("BodyDoji", 2), c.B(0) <= c.T("BodyDoji", 2))

    add("CDLTRISTAR", 3, 12, lambda c: _all(tristar_base(c), _any(_all(c.body_up(1, 2), c.top(0) < c.top(1)),
        _all(c.body_down(1, 2), c.bot(0) > c.bot(1)))),
        lambda c: F.when(_all(c.body_up(1, 2), c.top(0) < c.top(1)), F.lit(-100)).otherwise(F.lit(100)))
    add("CDLUNIQUE3RIVER", 3, 12, lambda c: _all(c.B(2) > c.T("BodyLong", 2), c.black(2), c.black(1), c.C(1) > c.C(2),
        c.O(1) <= c.O(2), c.L(1) < c.L(2), c.B(0) < c.T("BodyShort", 0), c.white(0), c.O(0) > c.L(1)), _const(100))
    add("CDLUPSIDEGAP2CROWS", 3, 12, lambda c: _all(c.white(2), c.B(2) > c.T("BodyLong", 2), c.black(1),
        c.B(1) <= c.T("BodyShort", 1), c.body_up(1, 2), c.black(0), c.O(0) > c.O(1), c.C(0) < c.C(1), c.C(0) > c.C(2)),
        _const(-100))
    add("CDLXSIDEGAP3METHODS", 3, 2, lambda c: _all(c.col(2) == c.col(1), c.col(1) == -c.col(0), c.O(0) < c.top(1),
        c.O(0) > c.bot(1), c.C(0) < c.top(2), c.C(0) > c.bot(2), _any(_all(c.white(2), c.body_up(1, 2)),
        _all(c.black(2), c.body_down(1, 2)))), lambda c: c.col(2) * 100)
    return P


PATTERNS: list[Pattern] = _patterns()

# The two hikkake patterns carry state (a setup waits up to three rows for
# its confirmation) and are built in ``operators.candles``.
STATEFUL = ("CDLHIKKAKE", "CDLHIKKAKEMOD")
