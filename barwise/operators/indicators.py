"""Indicators that are native window expressions over each series.

Every function returns a dict of named Columns, so one ``select`` can compute
many indicators over one sort of the data.  Warm-up rows (fewer rows than the
indicator's lookback) are NULL.  Periods count rows, not time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.guards import EPS
from barwise.operators.series import BARS, SeriesSpec, check_period, masked


def rn(spec: SeriesSpec = BARS) -> Column:
    return F.row_number().over(spec.window()) - 1


def weighted_trailing_sum(x: str, weights: list[float], spec: SeriesSpec = BARS) -> Column:
    """sum(weights[k] * x[t-k]) over the last len(weights) rows (weights[0]
    applies to the current row); NULL if any of them is."""
    w = spec.window()
    terms = [F.lit(float(v)) * (F.lag(x, k).over(w) if k else F.col(x)) for k, v in enumerate(weights)]
    while len(terms) > 1:  # added in pairs, so long sums don't nest deeply
        terms = [a + b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) & ~1 :]
    return terms[0]


def sma(x: str, n: int, spec: SeriesSpec = BARS) -> Column:
    check_period(n)
    return masked(F.avg(x).over(spec.trailing(n)), rn(spec), n - 1)


def wma(x: str, n: int, spec: SeriesSpec = BARS) -> Column:
    check_period(n)
    num = weighted_trailing_sum(x, [float(n - k) for k in range(n)], spec)
    return masked(num / F.lit(n * (n + 1) / 2.0), rn(spec), n - 1)


def trima_periods(n: int) -> tuple[int, int]:
    if n % 2 == 1:
        return (n + 1) // 2, (n + 1) // 2
    return n // 2, n // 2 + 1


def var_pop(x: str, n: int, spec: SeriesSpec = BARS) -> Column:
    return masked(F.var_pop(x).over(spec.trailing(n)), rn(spec), n - 1)


def stddev_guarded(variance: Column, nbdev: float = 1.0) -> Column:
    """nbdev * sqrt(var), 0 when the variance is under 1e-8."""
    return F.when(variance < EPS, F.lit(0.0)).otherwise(F.lit(nbdev) * F.sqrt(variance))


def bbands(x: str, n: int = 5, up: float = 2.0, dn: float = 2.0, spec: SeriesSpec = BARS) -> dict[str, Column]:
    check_period(n)
    mid = sma(x, n, spec)
    sd = stddev_guarded(var_pop(x, n, spec))
    return {"upper": mid + F.lit(up) * sd, "middle": mid, "lower": mid - F.lit(dn) * sd}


def midpoint(x: str, n: int = 14, spec: SeriesSpec = BARS) -> Column:
    w = spec.trailing(n)
    return masked((F.max(x).over(w) + F.min(x).over(w)) / 2, rn(spec), n - 1)


def midprice(h: str, l: str, n: int = 14, spec: SeriesSpec = BARS) -> Column:
    w = spec.trailing(n)
    return masked((F.max(h).over(w) + F.min(l).over(w)) / 2, rn(spec), n - 1)


def apo_ppo(x: str, fast: int = 12, slow: int = 26, spec: SeriesSpec = BARS) -> dict[str, Column]:
    if slow < fast:
        fast, slow = slow, fast
    f = F.avg(x).over(spec.trailing(fast))
    s = F.avg(x).over(spec.trailing(slow))
    r = rn(spec)
    return {
        "apo": masked(f - s, r, slow - 1),
        "ppo": masked(F.when(s == 0, F.lit(0.0)).otherwise(100 * (f - s) / s), r, slow - 1),
    }


def aroon(h: str, l: str, n: int = 14, spec: SeriesSpec = BARS) -> dict[str, Column]:
    """Rows since the highest high / lowest low of the last n+1 rows; the
    latest row wins ties (struct order: value, then position)."""
    r = rn(spec)
    w = spec.window().rowsBetween(-n, 0)
    hi_pos = F.max(F.struct(F.col(h), r.alias("p"))).over(w)["p"]
    lo_pos = F.max(F.struct(-F.col(l), r.alias("p"))).over(w)["p"]
    up = F.lit(100.0) * (F.lit(n) - (r - hi_pos)) / F.lit(n)
    down = F.lit(100.0) * (F.lit(n) - (r - lo_pos)) / F.lit(n)
    return {
        "aroon_down": masked(down, r, n),
        "aroon_up": masked(up, r, n),
        "aroon_osc": masked(up - down, r, n),
    }


def bop(o="open", h="high", l="low", c="close") -> Column:
    rng = F.col(h) - F.col(l)
    return F.when(rng < EPS, F.lit(0.0)).otherwise((F.col(c) - F.col(o)) / rng)


def cci(h="high", l="low", c="close", n: int = 14, spec: SeriesSpec = BARS) -> Column:
    tp = (F.col(h) + F.col(l) + F.col(c)) / 3
    w = spec.trailing(n)
    m = F.avg(tp).over(w)
    vals = F.collect_list(tp).over(w)
    md = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + F.abs(v - m)) / F.size(vals)
    flat = F.max(tp).over(w) == F.min(tp).over(w)  # where rounding keeps md from 0
    val = F.when(flat | (md == 0), F.lit(0.0)).otherwise((tp - m) / (F.lit(0.015) * md))
    return masked(val, rn(spec), n - 1)


def willr(h="high", l="low", c="close", n: int = 14, spec: SeriesSpec = BARS) -> Column:
    w = spec.trailing(n)
    hh = F.max(h).over(w)
    ll = F.min(l).over(w)
    val = F.when((hh - ll) < EPS, F.lit(0.0)).otherwise(F.lit(-100.0) * (hh - F.col(c)) / (hh - ll))
    return masked(val, rn(spec), n - 1)


def momentum(x: str, n: int = 10, spec: SeriesSpec = BARS) -> dict[str, Column]:
    p = F.lag(x, n).over(spec.window())
    v = F.col(x)
    zero = p == 0
    r = rn(spec)

    def ratio(e):
        return masked(F.when(zero, F.lit(0.0)).otherwise(e), r, n)

    return {
        "mom": masked(v - p, r, n),
        "roc": ratio(F.lit(100.0) * (v / p - 1)),
        "rocp": ratio((v - p) / p),
        "rocr": ratio(v / p),
        "rocr100": ratio(F.lit(100.0) * v / p),
    }


def linear_regression(x: str, n: int = 14, spec: SeriesSpec = BARS) -> dict[str, Column]:
    """Least-squares line over positions 0 (oldest) .. n-1 (current)."""
    check_period(n)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    sy = F.sum(x).over(spec.trailing(n))
    sxy = weighted_trailing_sum(x, [float(n - 1 - k) for k in range(n)], spec)
    den = n * sxx - sx * sx
    m = (F.lit(float(n)) * sxy - F.lit(sx) * sy) / F.lit(den)
    b = (sy - m * F.lit(sx)) / F.lit(float(n))
    r = rn(spec)
    return {
        "linearreg": masked(b + m * F.lit(float(n - 1)), r, n - 1),
        "slope": masked(m, r, n - 1),
        "intercept": masked(b, r, n - 1),
        "angle": masked(F.degrees(F.atan(m)), r, n - 1),
        "tsf": masked(b + m * F.lit(float(n)), r, n - 1),
    }


def rolling_extremes(x: str, n: int = 30, spec: SeriesSpec = BARS) -> dict[str, Column]:
    r = rn(spec)
    w = spec.trailing(n)
    return {
        "max": masked(F.max(x).over(w), r, n - 1),
        "min": masked(F.min(x).over(w), r, n - 1),
        "maxindex": masked(F.max(F.struct(F.col(x), r.alias("p"))).over(w)["p"].cast("long"), r, n - 1),
        "minindex": masked(F.max(F.struct(-F.col(x), r.alias("p"))).over(w)["p"].cast("long"), r, n - 1),
        "sum": masked(F.sum(x).over(w), r, n - 1),
    }


def mfi(h="high", l="low", c="close", v="volume", n: int = 14, spec: SeriesSpec = BARS) -> Column:
    """Money flow index; needs the pre-computed typical price column ``_tp``
    and flow sign columns from ``mfi_inputs``."""
    w = spec.trailing(n)
    p = F.sum("_pos_flow").over(w)
    m = F.sum("_neg_flow").over(w)
    val = F.when((p + m) < 1, F.lit(0.0)).otherwise(F.lit(100.0) * p / (p + m))
    return masked(val, rn(spec), n)


def mfi_inputs(h="high", l="low", c="close", v="volume", spec: SeriesSpec = BARS) -> dict[str, Column]:
    tp = (F.col(h) + F.col(l) + F.col(c)) / 3
    prev = F.lag(tp).over(spec.window())
    flow = tp * F.coalesce(F.col(v), F.lit(0.0))
    return {
        "_pos_flow": F.when(tp > prev, flow).otherwise(F.lit(0.0)),
        "_neg_flow": F.when(tp < prev, flow).otherwise(F.lit(0.0)),
    }


def ultosc_inputs(h="high", l="low", c="close", spec: SeriesSpec = BARS) -> dict[str, Column]:
    pc = F.lag(c).over(spec.window())
    lo = F.least(F.col(l), pc)
    hi = F.greatest(F.col(h), pc)
    return {
        "_bp": F.when(pc.isNotNull(), F.col(c) - lo),
        "_tr": F.when(pc.isNotNull(), hi - lo),
    }


def ultosc(p1: int = 7, p2: int = 14, p3: int = 28, spec: SeriesSpec = BARS) -> Column:
    periods = sorted([p1, p2, p3])

    def a(m):
        w = spec.trailing(m)
        bp = F.sum("_bp").over(w)
        tr = F.sum("_tr").over(w)
        return F.when(tr == 0, F.lit(0.0)).otherwise(bp / tr)

    val = F.lit(100.0) * (4 * a(periods[0]) + 2 * a(periods[1]) + a(periods[2])) / 7
    return masked(val, rn(spec), periods[2])


def true_range(h="high", l="low", c="close", spec: SeriesSpec = BARS) -> Column:
    pc = F.lag(c).over(spec.window())
    return F.when(pc.isNotNull(), F.greatest(F.col(h), pc) - F.least(F.col(l), pc))


def doji(o="open", h="high", l="low", c="close", n: int = 10, factor: float = 0.1, spec: SeriesSpec = BARS) -> Column:
    """100 when the body is at most ``factor`` times the mean range of the n
    previous rows, else 0; NULL on the first n rows."""
    body = F.abs(F.col(c) - F.col(o))
    avg_range = F.avg(F.col(h) - F.col(l)).over(spec.before(n))
    val = F.when(body <= F.lit(factor) * avg_range, F.lit(100)).otherwise(F.lit(0))
    return masked(val, rn(spec), n).cast("int")


def ad_line(h="high", l="low", c="close", v="volume", spec: SeriesSpec = BARS) -> Column:
    """Running sum of volume, weighted by where the close lies in its bar."""
    span = F.col(h) - F.col(l)
    place = F.when(span == 0, F.lit(0.0)).otherwise(((F.col(c) - F.col(l)) - (F.col(h) - F.col(c))) / span)
    return F.sum(place * F.coalesce(F.col(v), F.lit(0.0))).over(spec.running())


def obv(c="close", v="volume", spec: SeriesSpec = BARS) -> Column:
    """Running sum of volume, signed by the change of the close; the first bar counts."""
    volume, before = F.coalesce(F.col(v), F.lit(0.0)), F.lag(c).over(spec.window())
    step = F.when(before.isNull() | (F.col(c) > before), volume).when(F.col(c) < before, -volume).otherwise(F.lit(0.0))
    return F.sum(step).over(spec.running())


def one_row_return(x: str, spec: SeriesSpec = BARS) -> Column:
    """Change from the row before as a share of it; 0 where that is 0."""
    before = F.lag(x).over(spec.window())
    return F.when(before == 0, F.lit(0.0)).otherwise((F.col(x) - before) / before)


def beta(rx: str, ry: str, n: int = 5, spec: SeriesSpec = BARS) -> Column:
    """Slope of the returns ``ry`` on the returns ``rx`` over n rows."""
    w = spec.trailing(n)
    sx, sy = F.sum(rx).over(w), F.sum(ry).over(w)
    sxy, sxx = F.sum(F.col(rx) * F.col(ry)).over(w), F.sum(F.col(rx) * F.col(rx)).over(w)
    den = F.lit(float(n)) * sxx - sx * sx
    return masked(F.when(den == 0, F.lit(0.0)).otherwise((F.lit(float(n)) * sxy - sx * sy) / den), rn(spec), n)


def correl(x: str, y: str, n: int = 30, spec: SeriesSpec = BARS) -> Column:
    """Pearson correlation over n rows; 0 where a series hardly moves."""
    w = spec.trailing(n)
    spread = F.var_pop(x).over(w) * F.var_pop(y).over(w)
    return masked(F.when(spread < 1e-8, F.lit(0.0)).otherwise(F.covar_pop(x, y).over(w) / F.sqrt(spread)), rn(spec), n - 1)
