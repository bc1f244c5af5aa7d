"""Seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990).

A numpy kernel for one short series, run by Spark on every series of a panel at once
through `groupBy(series).applyInPandas`. The inner loop follows the paper: detrend,
smooth each cycle-subseries, low-pass the result, deseasonalise, smooth the trend.
Neighbourhood weights are tricube, fits are local polynomials of degree 0 or 1, and the
smoothers evaluate every point (jump 1).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _loess_at(y: np.ndarray, n: int, window: int, degree: int, xs: float, left: int, right: int) -> float | None:
    """Local fit at position `xs` (1-based) from points `left..right`; None when all weights vanish."""
    h = max(xs - left, right - xs)
    if window > n:
        h += (window - n) // 2
    j = np.arange(left, right + 1, dtype=float)
    r = np.abs(j - xs)
    w = np.zeros(r.shape)
    near = r <= 0.999 * h
    close = r <= 0.001 * h
    w[near] = (1.0 - (r[near] / h) ** 3) ** 3 if h > 0 else 1.0
    w[close] = 1.0
    total = w.sum()
    if total <= 0.0:
        return None
    w = w / total
    if h > 0.0 and degree > 0:
        centre = float((w * j).sum())
        b = xs - centre
        c = float((w * (j - centre) ** 2).sum())
        if math.sqrt(c) > 0.001 * (n - 1.0):
            b = b / c
            w = w * (b * (j - centre) + 1.0)
    return float((w * y[left - 1 : right]).sum())


def _loess(y: np.ndarray, window: int, degree: int) -> np.ndarray:
    """LOESS smooth of every point with a sliding window of `window` neighbours."""
    n = len(y)
    out = np.empty(n)
    if n < 2:
        out[:] = y
        return out
    if window >= n:
        left, right = 1, n
        for i in range(1, n + 1):
            v = _loess_at(y, n, window, degree, float(i), left, right)
            out[i - 1] = y[i - 1] if v is None else v
        return out
    half = (window + 1) // 2
    left, right = 1, window
    for i in range(1, n + 1):
        if i > half and right != n:
            left += 1
            right += 1
        v = _loess_at(y, n, window, degree, float(i), left, right)
        out[i - 1] = y[i - 1] if v is None else v
    return out


def _cycle_subseries(y: np.ndarray, period: int, window: int, degree: int) -> np.ndarray:
    """Smooth each cycle-subseries and extend it by one cycle at both ends (length n + 2 * period)."""
    n = len(y)
    out = np.zeros(n + 2 * period)
    for j in range(1, period + 1):
        k = (n - j) // period + 1
        sub = y[j - 1 :: period][:k]
        ext = np.empty(k + 2)
        ext[1 : k + 1] = _loess(sub, window, degree)
        v = _loess_at(sub, k, window, degree, 0.0, 1, min(window, k))
        ext[0] = ext[1] if v is None else v
        v = _loess_at(sub, k, window, degree, float(k + 1), max(1, k - window + 1), k)
        ext[k + 1] = ext[k] if v is None else v
        out[j - 1 :: period][: k + 2] = ext
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    """Running-sum moving average, length len(x) - length + 1."""
    m = len(x) - length + 1
    out = np.empty(m)
    v = float(x[:length].sum())
    out[0] = v / length
    for i in range(1, m):
        v = v - x[i - 1] + x[i + length - 1]
        out[i] = v / length
    return out


def stl(
    y,
    period: int = 4,
    seasonal: int = 7,
    trend: int = 9,
    low_pass: int = 5,
    seasonal_deg: int = 1,
    trend_deg: int = 1,
    low_pass_deg: int = 1,
    inner: int = 5,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trend, seasonal, resid) of a complete series without robustness passes."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    t = np.zeros(n)
    s = np.zeros(n)
    for _ in range(inner):
        cycles = _cycle_subseries(y - t, period, seasonal, seasonal_deg)
        low = _moving_average(_moving_average(_moving_average(cycles, period), period), 3)
        low = _loess(low, low_pass, low_pass_deg)
        s = cycles[period : period + n] - low
        t = _loess(y - s, trend, trend_deg)
    return t, s, y - s - t


def decompose_frame(pdf: pd.DataFrame, period: int = 4, min_length: int = 8) -> pd.DataFrame:
    """One series `(series, date, value)` in, `(series, date, value, trend, seasonal, resid)` out."""
    cols = ["series", "date", "value", "trend", "seasonal", "resid"]
    pdf = pdf.sort_values("date")
    if len(pdf) < min_length:
        return pd.DataFrame(columns=cols)
    t, s, r = stl(pdf["value"].to_numpy(dtype=float), period=period)
    return pd.DataFrame(
        {"series": pdf["series"].to_numpy(), "date": pdf["date"].to_numpy(), "value": pdf["value"].to_numpy(dtype=float),
         "trend": t, "seasonal": s, "resid": r}
    )[cols]
