"""NumPy kernels run inside tasks: filter gains, smoothing weights, regression."""

import tracemalloc

import numpy as np
import pytest

from stillwater.functions import cleaning as C


@pytest.mark.parametrize(
    "freq, expected",
    [(0.004, 0.000468), (0.008, 0.5), (0.03, 1.0), (0.08, 0.5), (0.12, 0.002485)],
)
def test_bandpass_gain(freq, expected):
    assert C.filter_gain(freq, 2.0, 0.008, 0.08) == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize(
    "freq, expected",
    [(0.004, 0.000969), (0.008, 0.5), (0.03, 0.999998), (0.08, 1.0), (0.12, 1.0)],
)
def test_highpass_gain(freq, expected):
    assert C.filter_gain(freq, 2.0, 0.008, None) == pytest.approx(expected, abs=2e-6)


def test_cutoff_at_nyquist_rejected():
    with pytest.raises(ValueError):
        C.butterworth_sections(5, 0.008, 0.25, 2.0)


def filtered_frame_by_frame(x, tr, low, high):
    """Both passes over one padded series, one frame after the other."""
    sections, ncoef = C.butterworth_sections(C.FILTER_ORDER, low, high, tr)
    pad = 3 * ncoef
    series = [*(2 * x[0] - x[pad:0:-1]), *x, *(2 * x[-1] - x[-2 : -pad - 2 : -1])]
    for _ in range(2):
        for b, a in sections:
            level = b.sum() / a.sum()
            before, after = [series[0]] * 2, [series[0] * level] * 2
            out = []
            for value in series:
                new = b[0] * value + b[1] * before[0] + b[2] * before[1] - a[1] * after[0] - a[2] * after[1]
                before, after = [value, before[0]], [new, after[0]]
                out.append(new)
            series = out
        series = series[::-1]
    return np.array(series[pad : pad + len(x)])


@pytest.mark.parametrize("n", [34, 61, 62, 128, 190, 1000])
@pytest.mark.parametrize("high", [0.08, None])
def test_filtering_in_chunks_equals_frame_by_frame(n, high):
    y = np.random.default_rng(n).normal(size=(3, n)).cumsum(axis=1) + 50
    got = C.filter_rows(y, 2.0, 0.008, high)
    assert np.allclose(got, [filtered_frame_by_frame(row, 2.0, 0.008, high) for row in y], atol=1e-8)


def test_filter_memory_is_linear_in_the_frames():
    y = np.random.default_rng(0).normal(size=(2, 50_000))
    tracemalloc.start()
    C.filter_rows(y, 2.0, 0.008, 0.08)
    assert tracemalloc.get_traced_memory()[1] < 12 * y.nbytes
    tracemalloc.stop()


def test_filter_passes_band_and_blocks_drift():
    n, tr = 600, 2.0
    t = np.arange(n) * tr
    inband = np.sin(2 * np.pi * 0.03 * t)
    drift = np.sin(2 * np.pi * 0.001 * t)
    mid = slice(200, 400)
    passed, blocked = C.filter_rows(np.stack([inband, drift]), tr, 0.008, 0.08)
    assert np.allclose(passed[mid], inband[mid], atol=0.05)
    assert np.abs(blocked[mid]).max() < 0.05


def test_filter_needs_more_frames_than_padding():
    with pytest.raises(ValueError):
        C.filter_rows(np.zeros((1, 30)), 2.0, 0.008, 0.08)


def test_gaussian_weights_two_mm():
    w = C.gaussian_weights(2.0, 6.0)
    r = (len(w) - 1) // 2
    assert np.allclose(w[r:r + 6], [0.313149, 0.230123, 0.091324, 0.019572, 0.002265, 0.000142], atol=1e-6)


def test_gaussian_weights_six_mm():
    w = C.gaussian_weights(6.0, 6.0)
    r = (len(w) - 1) // 2
    assert np.allclose(w[r:], [0.888865, 0.055554, 0.000014], atol=1e-6)


def test_smoothing_keeps_constant_image():
    vols = np.full((2, 5, 6, 4), 3.5)
    out = C.smooth_volumes(vols, (2.0, 2.0, 2.0))
    assert np.allclose(out, 3.5)


def test_regression_residual_matches_hand_values():
    y = C.detrend_rows(np.array([[1.0, 3, 2, 6, 4, 8]]))
    x = np.array([[0.0], [1], [0], [2], [1], [1]])
    q = C.prepare_design(x)
    res = C.residualize(y, q)
    assert np.allclose(res, [[0.4375, 0.1875, -0.4375, 0, -1.625, 1.4375]])


def test_residuals_orthogonal_and_duplicates_harmless():
    rng = np.random.default_rng(0)
    y = rng.normal(size=(5, 50))
    x = rng.normal(size=(50, 3))
    q1 = C.prepare_design(x)
    q2 = C.prepare_design(np.hstack([x, x[:, :1]]))
    r1 = C.residualize(C.detrend_rows(y), q1)
    r2 = C.residualize(C.detrend_rows(y), q2)
    assert np.allclose(r1, r2)
    xd = C.detrend_rows(x.T).T
    assert np.allclose(r1 @ xd, 0, atol=1e-9)
