"""Parabolic stop-and-reverse and Ehlers' cycle measures for one series.

Both feed each value into the next, so they run row by row within a series
(NumPy arrays; the kernel runner calls them per series).

Stop-and-reverse follows Wilder (New Concepts in Technical Trading Systems,
1978).  The cycle measures follow Ehlers (Rocket Science for Traders, 2001).
Only the dominant period needs a loop there; phase, sine waves, trendline and
trend mode are array expressions of the period.
"""

from __future__ import annotations

import cmath
import math

import numpy as np

#: Weights of the four-row smoother, newest first, and of the quadrature filter
#: for rows 0, 2, 4 and 6 back.
SMOOTHER = np.array([4.0, 3.0, 2.0, 1.0]) / 10.0
QUADRATURE = (0.0962, 0.5769, -0.5769, -0.0962)
SHORTEST, LONGEST = 6.0, 50.0


def parabolic_sar(
    high: np.ndarray,
    low: np.ndarray,
    start_value: float = 0.0,
    offset_on_reverse: float = 0.0,
    af_init_long: float = 0.02,
    af_long: float = 0.02,
    af_max_long: float = 0.2,
    af_init_short: float = 0.02,
    af_short: float = 0.02,
    af_max_short: float = 0.2,
    signed: bool = False,
) -> np.ndarray:
    """The stop of each row from the second on; the first row has none.

    A short position is a long one in prices with the sign turned, so one rule
    serves both.  The stop moves towards the trade's best price by the
    acceleration, and never past the two rows before (the first row only starts
    the first trade).  When a row reaches the
    stop, the position turns and its stop is the best price of the trade that
    ended, moved away by ``offset_on_reverse`` of its value.

    The first trade is long unless the second row's midpoint is below the
    first's.  Its stop is the first row's low or high.  A ``start_value`` above 0
    makes it long with that stop, one below 0 short with its magnitude.  With
    ``signed``, stops of short positions are negative.
    """
    out = np.full(len(high), np.nan)
    if len(high) < 2:
        return out
    pace = {1: (af_init_long, af_long, af_max_long), -1: (af_init_short, af_short, af_max_short)}
    #: For each side the prices that favour and that threaten it.
    good = {1: high.tolist(), -1: (-low).tolist()}
    bad = {1: low.tolist(), -1: (-high).tolist()}
    if start_value:
        side = 1 if start_value > 0 else -1
    else:
        side = 1 if high[1] + low[1] >= high[0] + low[0] else -1
    stop = float(start_value) if start_value else bad[side][0]
    best, speed = good[side][0], min(pace[side][0], pace[side][2])
    for t in range(1, len(high)):
        stop = min([stop, *bad[side][max(t - 2, 1) : t]])
        if bad[side][t] <= stop:
            side = -side
            stop = min(-best, *bad[side][t - 1 : t + 1])  # beyond the last two bars, this one included
            stop -= abs(stop) * offset_on_reverse
            best, speed = good[side][t], min(pace[side][0], pace[side][2])
        elif good[side][t] > best:
            best, speed = good[side][t], min(speed + pace[side][1], pace[side][2])
        out[t] = stop if signed and side < 0 else abs(stop)
        stop += speed * (best - stop)
    return out


def dominant_cycle(smooth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dominant period, smoothed, and the in-phase and quadrature parts.

    The quadrature filter turns a wave by 90 degrees; its gain follows the
    period.  The angle by which the phasor turns from row to row gives the next
    period, which changes by half at most and stays within 6 to 50 rows.
    """
    lead_in = [0.0] * 6
    wave, detrended, quadrature, in_phase = (list(lead_in) for _ in range(4))

    def turned(values: list[float]) -> float:
        return gain * sum(w * v for w, v in zip(QUADRATURE, values[-1:-8:-2], strict=True))

    period = slow = SHORTEST
    phasor = spin = 0j
    periods = np.empty(len(smooth))
    for t, value in enumerate(smooth.tolist()):
        gain = 0.075 * period + 0.54
        wave.append(value)
        detrended.append(turned(wave) if t >= 6 else 0.0)
        quadrature.append(turned(detrended))
        in_phase.append(detrended[-4])
        advanced = complex(in_phase[-1] - turned(quadrature), quadrature[-1] + turned(in_phase))
        before, phasor = phasor, 0.2 * advanced + 0.8 * phasor
        spin = 0.2 * phasor * before.conjugate() + 0.8 * spin
        angle = abs(cmath.phase(spin))
        measured = 2 * math.pi / angle if angle else period
        measured = min(max(measured, 0.67 * period, SHORTEST), 1.5 * period, LONGEST)
        period += 0.2 * (measured - period)
        slow += 0.33 * (period - slow)
        periods[t] = slow
    return periods, np.array(in_phase[6:]), np.array(quadrature[6:])


def _over_cycle(values: np.ndarray, length: np.ndarray, weights) -> np.ndarray:
    """For each row the sum of the last ``length`` values, newest first, times
    ``weights(length)``; the first value stands for rows before the first."""
    out = np.zeros(len(values), dtype=complex)
    padded = np.concatenate([np.full(int(LONGEST), values[0]), values])
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        back = padded[rows[:, None] + int(LONGEST) - np.arange(n)]
        out[rows] = back @ weights(n)
    return out


def _weighted(values: np.ndarray) -> np.ndarray:
    """The four-row smoother, with the first value before the first row."""
    return np.convolve(np.concatenate([np.full(3, values[0]), values]), SMOOTHER, mode="valid")


def adaptive_average(price: np.ndarray, in_phase: np.ndarray, quadrature: np.ndarray, fast: float, slow: float) -> tuple[np.ndarray, np.ndarray]:
    """MAMA and FAMA: averages that follow faster the less the phase moves."""
    phase = np.degrees(np.arctan(np.divide(quadrature, in_phase, out=np.zeros_like(quadrature), where=in_phase != 0)))
    fall = np.maximum(-np.diff(phase, prepend=phase[0]), 1.0)
    mama, fama = np.empty(len(price)), np.empty(len(price))
    m = f = float(price[0])
    for t, (p, alpha) in enumerate(zip(price.tolist(), np.maximum(fast / fall, slow).tolist(), strict=True)):
        m += alpha * (p - m)
        f += 0.5 * alpha * (m - f)
        mama[t], fama[t] = m, f
    return mama, fama


def trend_mode(period: np.ndarray, phase: np.ndarray, sine: np.ndarray, lead: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """1 in a trend, 0 in a cycle.  It is a cycle for half a period after the
    sine waves cross, and while the phase advances about as fast as the period
    says, unless price and trendline are 1.5 % apart."""
    rows = np.arange(len(period))
    above = sine > lead
    crossed = np.concatenate([[True], above[1:] != above[:-1]])
    since = rows - np.maximum.accumulate(np.where(crossed, rows, 0)) + 1
    pace = np.diff(phase, prepend=phase[0]) * period / 360.0
    cycle = (since < 0.5 * period) | ((pace > 0.67) & (pace < 1.5))
    return (~cycle | (apart >= 0.015)).astype(float)


def hilbert(price: np.ndarray, fast_limit: float = 0.5, slow_limit: float = 0.05) -> dict[str, np.ndarray]:
    """All cycle measures of one series, from its first row on: smooth,
    smooth_period, inphase, quadrature, mama, fama, dcphase, sine, leadsine,
    trendline and trendmode.  Early rows still depend on the start."""
    names = ["smooth", "smooth_period", "inphase", "quadrature", "mama", "fama", "dcphase", "sine", "leadsine", "trendline", "trendmode"]
    price = np.asarray(price, dtype=float)
    if not len(price):
        return {k: np.zeros(0) for k in names}
    smooth = _weighted(price)
    period, in_phase, quadrature = dominant_cycle(smooth)
    mama, fama = adaptive_average(price, in_phase, quadrature, fast_limit, slow_limit)
    length = np.rint(period).astype(int)
    # The phase of one cycle's Fourier component, a quarter turn on, plus the
    # smoother's delay of one row.
    component = _over_cycle(smooth, length, lambda n: np.exp(2j * np.pi * np.arange(n) / n))
    phase = np.degrees(np.arctan2(component.imag, component.real)) + 90 + 360 / period
    phase = 315 - np.mod(315 - phase, 360)
    sine, lead = np.sin(np.radians(phase)), np.sin(np.radians(phase + 45))
    trendline = _weighted(_over_cycle(price, length, lambda n: np.full(n, 1 / n)).real)
    apart = np.abs(smooth - trendline) / np.maximum(np.abs(trendline), 1e-300)
    mode = trend_mode(period, phase, sine, lead, apart)
    return dict(zip(names, (smooth, period, in_phase, quadrature, mama, fama, phase, sine, lead, trendline, mode), strict=True))


def masked_from(arr: np.ndarray, first: int) -> np.ndarray:
    out = np.array(arr, dtype=float)
    out[: min(first, len(out))] = np.nan
    return out
