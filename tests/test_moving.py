"""Moving averages by type and the indicators built on them."""

import numpy as np

from barwise.operators import moving as mv
from barwise.operators import recurrences as rec


def test_simple_and_weighted_windows():
    x = np.arange(1.0, 21.0)
    assert np.isnan(mv.sma(x, 5)[:4]).all() and mv.sma(x, 5)[4] == 3.0
    assert np.isclose(mv.wma(x, 3)[2], (1 * 1 + 2 * 2 + 3 * 3) / 6)
    # a linear series: the triangular average equals the simple one
    assert np.allclose(mv.trima(x, 10)[9:], mv.sma(x, 10)[9:])


def test_every_type_is_constant_on_a_constant_series():
    x = np.full(200, 7.0)
    for t in range(9):
        y = mv.ma(x, 10, t)
        assert np.allclose(y[~np.isnan(y)], 7.0), mv.MATYPES[t]


def test_macd_ext_with_exponential_parts_tracks_the_difference():
    x = np.cumsum(np.random.default_rng(2).normal(size=300)) + 100
    out = mv.macd_ext(x, 12, 1, 26, 1, 9, 1)
    line = rec.ema(x, 12) - rec.ema(x, 26)
    ok = ~np.isnan(out["macd"])
    assert np.allclose(out["macd"][ok], line[ok])
    assert np.allclose(out["hist"][ok], out["macd"][ok] - out["signal"][ok])


def test_bands_are_symmetric_around_any_average():
    x = np.cumsum(np.random.default_rng(4).normal(size=100)) + 50
    b = mv.bbands(x, 20, 2.0, 2.0, matype=1)
    ok = ~np.isnan(b["middle"])
    assert np.allclose(b["upper"][ok] - b["middle"][ok], b["middle"][ok] - b["lower"][ok])
