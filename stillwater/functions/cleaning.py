"""NumPy kernels run inside Spark tasks: Butterworth filtering, confound
regression, z-scoring and separable Gaussian smoothing.

Every kernel works on a block of series at once (rows are voxels, columns are
frames) so that a task works by matrix products.  The temporal filter takes
series of any length in chunks of frames and carries its state from one to the
next; the matrices of a chunk depend on the repetition time and the band only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Butterworth order of the temporal filter.
FILTER_ORDER = 5
# Gaussian smoothing kernel: FWHM in mm and truncation at this many sigmas.
SMOOTHING_FWHM = 6.0
KERNEL_TRUNCATE = 4.0
# Relative tolerance for a flat series or a dependent regressor.
FLAT_TOLERANCE = 1e-10
# Frames that the temporal filter passes at once.
CHUNK = 128


# -- Butterworth design --------------------------------------------------------


def _prototype_poles(order: int) -> np.ndarray:
    k = np.arange(order)
    return np.exp(1j * np.pi * (2 * k + order + 1) / (2 * order))


def butterworth_sections(order: int, low: float | None, high: float | None, tr: float):
    """Second-order sections ``(b, a)`` of a digital Butterworth filter.

    ``low`` is the high-pass cutoff and ``high`` the low-pass cutoff, in Hz;
    pass only one for a high- or low-pass filter.  Cutoffs are pre-warped with
    the bilinear transform at sampling interval ``tr``.  Returns the sections and
    the coefficient count of the equivalent single polynomial filter, which
    sets the edge padding.
    """
    nyquist = 0.5 / tr
    for f in (low, high):
        if f is not None and not (0 < f < nyquist):
            raise ValueError(f"cutoff {f} Hz must lie strictly between 0 and Nyquist {nyquist} Hz")
    fs2 = 4.0  # bilinear transform constant for a Nyquist-normalised design
    warp = lambda f: fs2 * math.tan(math.pi * (f / nyquist) / 2.0)
    p = _prototype_poles(order)
    if low is not None and high is not None:
        wl, wh = warp(low), warp(high)
        bw, wo = wh - wl, math.sqrt(wl * wh)
        half = p * bw / 2
        disc = np.sqrt(half * half - wo * wo)
        poles = np.concatenate([half + disc, half - disc])
        zeros = np.zeros(order)
        gain = bw**order
    elif low is not None:
        wo = warp(low)
        poles = wo / p
        zeros = np.zeros(order)
        gain = float(np.real(1.0 / np.prod(-p)))
    else:
        wo = warp(high)
        poles = wo * p
        zeros = np.zeros(0)
        gain = wo**order
    dz = (fs2 + zeros) / (fs2 - zeros)
    dp = (fs2 + poles) / (fs2 - poles)
    dz = np.concatenate([dz, -np.ones(len(dp) - len(dz))])
    dgain = gain * np.real(np.prod(fs2 - zeros) / np.prod(fs2 - poles))
    return _pair_sections(dz, dp, dgain), len(dp) + 1


def _pair_sections(zeros: np.ndarray, poles: np.ndarray, gain: float):
    """Group conjugate poles into second-order sections; zeros are real here."""
    upper = poles[np.imag(poles) > 1e-12]
    reals = np.real(poles[np.abs(np.imag(poles)) <= 1e-12])
    zeros = list(np.sort(np.real(zeros)))
    sections = []
    for pole in upper:
        z1, z2 = zeros.pop(), zeros.pop(0)
        b = np.array([1.0, -(z1 + z2), z1 * z2])
        a = np.array([1.0, -2 * pole.real, abs(pole) ** 2])
        sections.append((b, a))
    for pole in reals:
        z1 = zeros.pop()
        sections.append((np.array([1.0, -z1, 0.0]), np.array([1.0, -pole, 0.0])))
    b0, a0 = sections[0]
    sections[0] = (b0 * gain, a0)
    return sections


def _section_zi(b: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Direct-form-II-transposed state of a section in steady state for a unit input."""
    g = b.sum() / a.sum()
    z1 = b[2] - a[2] * g
    z0 = b[1] - a[1] * g + z1
    return np.array([z0, z1])


def _run_sections(sections, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pass ``x`` (time x series) through the sections frame by frame, from two rows of ``state`` for each."""
    y, state = x, state.copy()
    for i, (b, a) in enumerate(sections):
        z0, z1 = state[2 * i], state[2 * i + 1]
        out = np.empty_like(y)
        for t, xt in enumerate(y):
            out[t] = b[0] * xt + z0
            z0, z1 = b[1] * xt - a[1] * out[t] + z1, b[2] * xt - a[2] * out[t]
        state[2 * i], state[2 * i + 1] = z0, z1
        y = out
    return y, state


class ChunkFilter:
    """A filter that passes ``CHUNK`` frames at once and carries its state on.

    Filtering is linear in the frames and the state, so what it does to a chunk
    is four small matrices, whatever the length of the series.
    """

    def __init__(self, sections):
        n = 2 * len(sections)
        frames, state = np.eye(CHUNK, CHUNK + n), np.eye(n, CHUNK + n, CHUNK)
        y, after = _run_sections(sections, frames, state)
        self.frames, self.state = y[:, :CHUNK], y[:, CHUNK:]
        self.to_state, self.carried = after[:, :CHUNK], after[:, CHUNK:]
        gains = np.cumprod([1.0, *(b.sum() / a.sum() for b, a in sections)])
        self.steady = np.concatenate([_section_zi(b, a) * gain for (b, a), gain in zip(sections, gains)])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Filter ``x`` (time x series) as if its first frame had always been there."""
        state, out = np.outer(self.steady, x[0]), np.empty_like(x)
        for start in range(0, len(x), CHUNK):
            part = x[start : start + CHUNK]
            n = len(part)
            out[start : start + n] = self.frames[:n, :n] @ part + self.state[:n] @ state
            if n == CHUNK:
                state = self.to_state @ part + self.carried @ state
        return out


@lru_cache(maxsize=64)
def chunk_filter(tr: float, low: float | None, high: float | None, order: int = FILTER_ORDER) -> tuple[ChunkFilter, int]:
    """The Butterworth filter and the frames of padding at each end."""
    sections, ncoef = butterworth_sections(order, low, high, tr)
    return ChunkFilter(sections), 3 * ncoef


def filter_rows(y: np.ndarray, tr: float, low: float | None, high: float | None) -> np.ndarray:
    """Zero-phase filtering of each row over its columns (frames): forward, then backward.

    Ends are padded by odd reflection, and both passes start in a steady state.
    """
    run, pad = chunk_filter(tr, low, high)
    x = y.T
    n = len(x)
    if n <= pad:
        raise ValueError(f"series of {n} frames is too short for {pad} frames of padding")
    padded = np.concatenate([2 * x[0] - x[pad:0:-1], x, 2 * x[-1] - x[-2 : -pad - 2 : -1]])
    return run(run(padded)[::-1])[::-1][pad : pad + n].T


def filter_gain(freq_hz: float, tr: float, low: float | None, high: float | None, order: int = FILTER_ORDER) -> float:
    """Two-pass (forward-backward) power gain of the filter at a frequency."""
    sections, _ = butterworth_sections(order, low, high, tr)
    z = np.exp(1j * 2 * np.pi * freq_hz * tr)
    h = 1.0
    for b, a in sections:
        h *= (b[0] + b[1] / z + b[2] / z**2) / (a[0] + a[1] / z + a[2] / z**2)
    return float(abs(h) ** 2)


def band_for(tr: float, high_pass: float | None, low_pass: float | None):
    """Cutoffs actually applied: a low-pass at or above Nyquist is dropped."""
    nyquist = 0.5 / tr
    if low_pass is not None and low_pass >= nyquist:
        low_pass = None
    return high_pass, low_pass


# -- linear algebra on blocks --------------------------------------------------


def detrend_rows(y: np.ndarray) -> np.ndarray:
    """Remove each row's least-squares line over its columns (frames)."""
    n = y.shape[1]
    if n == 0:
        return y
    t = np.arange(n, dtype=float)
    tc = t - t.mean()
    denom = float((tc * tc).sum())
    yc = y - y.mean(axis=1, keepdims=True)
    if denom == 0:
        return yc
    slope = (yc @ tc) / denom
    return yc - slope[:, None] * tc[None, :]


def zscore_rows(y: np.ndarray, scale_of: np.ndarray | None = None) -> np.ndarray:
    """Population z-score per row; flat rows (relative to their scale) become 0."""
    ref = y if scale_of is None else scale_of
    mean = y.mean(axis=1, keepdims=True)
    sd = y.std(axis=1, keepdims=True)
    scale = np.maximum(1.0, np.abs(ref).max(axis=1, keepdims=True)) if ref.shape[1] else np.ones_like(sd)
    flat = sd <= FLAT_TOLERANCE * scale
    out = np.where(flat, 0.0, (y - mean) / np.where(flat, 1.0, sd))
    return out


def orthonormal_basis(x: np.ndarray) -> np.ndarray:
    """Orthonormal basis (frames x rank) of the column space of ``x``, by SVD."""
    if x.size == 0 or x.shape[1] == 0:
        return np.zeros((x.shape[0], 0))
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    if s.size == 0 or s[0] == 0:
        return np.zeros((x.shape[0], 0))
    tol = max(x.shape) * s[0] * np.finfo(float).eps
    return u[:, s > tol]


def prepare_design(x: np.ndarray, filtering: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Detrend, optionally filter, z-score and orthonormalise a design (frames x columns)."""
    if x.shape[1] == 0:
        return np.zeros((x.shape[0], 0))
    xt = detrend_rows(x.T)
    if filtering is not None:
        xt = filtering(xt)
    mean = xt.mean(axis=1, keepdims=True)
    sd = xt.std(axis=1, keepdims=True)
    scale = np.maximum(1.0, np.abs(xt).max(axis=1, keepdims=True))
    keep = (sd > FLAT_TOLERANCE * scale).ravel()
    xt = (xt[keep] - mean[keep]) / sd[keep]
    return orthonormal_basis(xt.T)


def residualize(y: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Rows of ``y`` minus their projection on the orthonormal columns of ``q``."""
    if q.shape[1] == 0:
        return y
    return y - (y @ q) @ q.T


# -- spatial smoothing -----------------------------------------------------------


def gaussian_weights(voxel_mm: float, fwhm: float = SMOOTHING_FWHM, truncate: float = KERNEL_TRUNCATE) -> np.ndarray:
    """Normalised Gaussian weights for offsets ``-r..r`` along one axis."""
    sigma = fwhm / (math.sqrt(8 * math.log(2)) * voxel_mm)
    radius = int(math.floor(truncate * sigma + 0.5))
    d = np.arange(-radius, radius + 1, dtype=float)
    w = np.exp(-(d * d) / (2 * sigma * sigma))
    return w / w.sum()


def convolve_axis(vol: np.ndarray, weights: np.ndarray, axis: int) -> np.ndarray:
    """Convolve along ``axis`` with edges reflected, the edge voxel repeated."""
    r = (len(weights) - 1) // 2
    if r == 0:
        return vol * weights[0]
    n = vol.shape[axis]
    idx = np.arange(-r, n + r)
    period = 2 * n
    m = np.mod(idx, period)
    idx = np.where(m < n, m, period - 1 - m)
    padded = np.take(vol, idx, axis=axis)
    out = np.zeros_like(vol, dtype=float)
    for o, w in enumerate(weights):
        sl = [slice(None)] * vol.ndim
        sl[axis] = slice(o, o + n)
        out += w * padded[tuple(sl)]
    return out


def smooth_volumes(vols: np.ndarray, voxel_sizes, fwhm: float = SMOOTHING_FWHM) -> np.ndarray:
    """Smooth a stack of volumes (frames x nx x ny x nz) along i, then j, then k."""
    out = np.nan_to_num(np.asarray(vols, dtype=float), nan=0.0, posinf=0.0, neginf=0.0)
    for axis, size in enumerate(voxel_sizes):
        out = convolve_axis(out, gaussian_weights(float(size), fwhm), axis + 1)
    return out
