"""Frequency filters, analytic-signal phase and dynamic time warping for one
series (NumPy only; run per series or per group by the kernel runner).

Butterworth design: the analogue prototype's poles, pre-warped band edges,
the low-, high- or band-pass transform and the bilinear map, kept as
second-order sections because the expanded high-order polynomial is badly
conditioned.  Zero-phase filtering runs the filter forward and backward
after padding each end with an odd reflection of ``3 * coefficient count``
rows; each pass starts from the filter's steady state for its first input.
"""

from __future__ import annotations

import numpy as np

# ---------------------------------------------------------------- design


def _prototype_poles(order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    return np.exp(1j * np.pi * (2 * k + order - 1) / (2 * order))


def _prewarp(freq_norm: float) -> float:
    """Analogue frequency for a digital cutoff given as a fraction of the
    Nyquist frequency (bilinear transform with sample rate 2)."""
    return 4.0 * np.tan(np.pi * freq_norm / 2.0)


def butter_sos(order: int, cutoff, fs: float, btype: str) -> np.ndarray:
    """Second-order sections ``[b0, b1, b2, 1, a1, a2]`` of a digital
    Butterworth filter.  ``cutoff`` is one frequency (low/high) or a pair
    (band), in the same unit as ``fs``."""
    if order < 1:
        raise ValueError("order must be >= 1")
    nyq = fs / 2.0
    p = _prototype_poles(order)
    if btype == "lowpass":
        wo = _prewarp(float(cutoff) / nyq)
        poles = p * wo
        zero_at = -1.0  # digital zeros
        n_zero_pairs = None
        gain = wo**order
    elif btype == "highpass":
        wo = _prewarp(float(cutoff) / nyq)
        poles = wo / p
        zero_at = 1.0
        gain = 1.0 / np.real(np.prod(-p))
    elif btype == "bandpass":
        lo, hi = cutoff
        w1, w2 = _prewarp(float(lo) / nyq), _prewarp(float(hi) / nyq)
        bw = w2 - w1
        wo = np.sqrt(w1 * w2)
        pl = p * bw / 2.0
        root = np.sqrt(pl * pl - wo * wo)
        poles = np.concatenate([pl + root, pl - root])
        zero_at = None
        gain = bw**order
    else:
        raise ValueError(f"unknown filter type {btype}")
    fs2 = 4.0
    zd_poles = (fs2 + poles) / (fs2 - poles)
    # analogue zeros: none (low), `order` at 0 (high), `order` at 0 (band)
    if btype == "lowpass":
        analog_zeros = np.array([])
    else:
        analog_zeros = np.zeros(order)
    degree = len(poles) - len(analog_zeros)
    k_d = gain * np.real(np.prod(fs2 - analog_zeros) / np.prod(fs2 - poles))
    # digital zeros: analogue zeros map to (fs2+z)/(fs2-z) = 1 for z = 0;
    # zeros at infinity map to -1
    digital_zeros = np.concatenate([np.ones(len(analog_zeros)), -np.ones(degree)])
    return _to_sos(digital_zeros, zd_poles, k_d)


def _to_sos(zeros: np.ndarray, poles: np.ndarray, gain: float) -> np.ndarray:
    """Group conjugate pole pairs (and a lone real pole) with real zeros into
    second-order sections; the gain goes to the first section."""
    poles = poles[np.argsort(np.abs(poles - 1))]
    complex_p = [q for q in poles if np.imag(q) > 1e-12]
    real_p = [np.real(q) for q in poles if abs(np.imag(q)) <= 1e-12]
    zeros = sorted(np.real(zeros).tolist())
    sections = []
    # alternate zeros so band-pass sections get one zero at +1 and one at -1
    plus = [z for z in zeros if z > 0]
    minus = [z for z in zeros if z <= 0]

    def take_two():
        out = []
        for _ in range(2):
            if plus and (len(plus) >= len(minus)):
                out.append(plus.pop())
            elif minus:
                out.append(minus.pop())
        return out

    for q in complex_p:
        zz = take_two()
        b = np.poly(zz) if zz else np.array([1.0])
        b = np.concatenate([b, np.zeros(3 - len(b))])
        a = np.real(np.poly([q, np.conj(q)]))
        sections.append(np.concatenate([b, a]))
    while real_p:
        q1 = real_p.pop()
        if real_p:
            q2 = real_p.pop()
            a = np.real(np.poly([q1, q2]))
            zz = take_two()
        else:
            a = np.concatenate([np.real(np.poly([q1])), [0.0]])
            zz = take_two()[:1]
        b = np.poly(zz) if zz else np.array([1.0])
        b = np.concatenate([b, np.zeros(3 - len(b))])
        sections.append(np.concatenate([b, a]))
    sos = np.array(sections, dtype=float)
    sos[0, :3] *= gain
    return sos


def coefficient_count(sos: np.ndarray) -> int:
    """Length of the equivalent (b, a) polynomials."""
    trailing = min(int((sos[:, 2] == 0).sum()), int((sos[:, 5] == 0).sum()))
    return 2 * len(sos) + 1 - trailing


# ---------------------------------------------------------------- filtering


def _section_zi(s: np.ndarray) -> np.ndarray:
    b, a = s[:3], s[3:]
    i_minus_a = np.array([[1.0 + a[1], -1.0], [a[2], 1.0]])
    rhs = b[1:] - a[1:] * b[0]
    return np.linalg.solve(i_minus_a, rhs)


def sos_steady_state(sos: np.ndarray) -> np.ndarray:
    zi = np.zeros((len(sos), 2))
    scale = 1.0
    for i, s in enumerate(sos):
        zi[i] = scale * _section_zi(s)
        scale *= s[:3].sum() / s[3:].sum()
    return zi


def padding(sos: np.ndarray) -> int:
    """Rows of odd reflection that zero-phase filtering puts before and after a series."""
    return 3 * coefficient_count(sos)


def sos_filter(sos: np.ndarray, x: np.ndarray, zi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x`` filtered from the state ``zi`` (two numbers a section), and the state after it."""
    y, after = np.asarray(x, dtype=float).tolist(), []
    for s, z in zip(sos, zi):
        b0, b1, b2, _, a1, a2 = (float(v) for v in s)
        z0, z1 = float(z[0]), float(z[1])
        for i, xi in enumerate(y):
            yi = b0 * xi + z0
            z0 = b1 * xi - a1 * yi + z1
            z1 = b2 * xi - a2 * yi
            y[i] = yi
        after.append((z0, z1))
    return np.array(y), np.array(after)


def zero_phase(sos: np.ndarray, x: np.ndarray) -> np.ndarray | None:
    """Forward-backward filtering with odd-reflection padding; None when the
    series is too short for the padding."""
    pad = padding(sos)
    n = len(x)
    if n <= pad:
        return None
    ext = np.concatenate([2 * x[0] - x[pad:0:-1], x, 2 * x[-1] - x[-2 : -pad - 2 : -1]])
    zi = sos_steady_state(sos)
    fwd, _ = sos_filter(sos, ext, zi * ext[0])
    back, _ = sos_filter(sos, fwd[::-1], zi * fwd[-1])
    return back[::-1][pad : pad + n]


def filtered(x: np.ndarray, order: int, cutoff, fs: float, btype: str) -> np.ndarray:
    y = zero_phase(butter_sos(order, cutoff, fs, btype), x)
    return np.full(len(x), np.nan) if y is None else y


# ---------------------------------------------------------------- phase


def analytic_phase(x: np.ndarray) -> np.ndarray:
    """Angle of the analytic signal (discrete Hilbert transform by FFT over
    the full length)."""
    n = len(x)
    if n == 0:
        return np.array([])
    spec = np.fft.fft(x)
    h = np.zeros(n)
    h[0] = 1.0
    if n % 2 == 0:
        h[n // 2] = 1.0
        h[1 : n // 2] = 2.0
    else:
        h[1 : (n + 1) // 2] = 2.0
    return np.angle(np.fft.ifft(spec * h))


# ---------------------------------------------------------------- warping


def dtw_last_match(a: np.ndarray, b: np.ndarray) -> np.ndarray | None:
    """Dynamic time warping of ``a`` onto ``b`` with absolute-difference cost
    and the symmetric step pattern (a diagonal step costs twice the local
    cost).  Returns, for each row of ``a``, the largest row of ``b`` on the
    optimal path; None if the inputs are not finite.

    The cumulative cost is filled one anti-diagonal at a time (every cell of
    an anti-diagonal depends only on the two previous ones).  Along it ``a`` runs
    forward and ``b`` backward, so all operands are slices, and only each cell's best
    step is kept.  Ties prefer the diagonal, then the step in ``a``, then the step in
    ``b``."""
    n, m = len(a), len(b)
    if n == 0 or m == 0 or not (np.isfinite(a).all() and np.isfinite(b).all()):
        return None
    backward = b[::-1]
    steps = np.zeros((n + m - 1, n), dtype=np.int8)
    # costs of the last two anti-diagonals by row of ``a``, led by a place for row -1
    older, old = np.full(n + 1, np.inf), np.full(n + 1, np.inf)
    old[1] = abs(a[0] - b[0])
    for s in range(1, n + m - 1):
        lo, hi = max(0, s - m + 1), min(n - 1, s) + 1
        d = np.abs(a[lo:hi] - backward[m - 1 - s + lo : m - 1 - s + hi])
        diagonal, in_a, in_b = older[lo:hi] + 2 * d, old[lo:hi] + d, old[lo + 1 : hi + 1] + d
        one = np.minimum(in_a, in_b)
        new = np.full(n + 1, np.inf)
        new[lo + 1 : hi + 1] = np.minimum(diagonal, one)
        steps[s, lo:hi] = (diagonal > one) * (1 + (in_a > in_b))
        older, old = old, new
    last = np.full(n, -1, dtype=np.int64)
    i, j = n - 1, m - 1
    last[i] = j
    while i > 0 or j > 0:
        step = steps[i + j, i]
        i, j = i - (step != 2), j - (step != 1)
        last[i] = max(last[i], j)
    return last


def zscore(x: np.ndarray) -> np.ndarray:
    """(x - mean) / population deviation; NaN everywhere when the deviation
    is 0 (the group is then left blank)."""
    sd = np.std(x)
    if not np.isfinite(sd) or sd == 0:
        return np.full(len(x), np.nan)
    return (x - np.mean(x)) / sd
