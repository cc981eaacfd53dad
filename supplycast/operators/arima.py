"""ARIMA(3,1,1) forecasts per series as a model feature.

Each series is short (one row per month), so the fit runs per series in
``applyInPandas`` with numpy: conditional least squares started by Hannan and Rissanen
(a long autoregression estimates the innovations, then the differenced series is
regressed on its own lags and the lagged innovations). Series with too little history,
or whose fit fails or is unstable, get the training mean instead, flagged in
``fallback``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fill_history(values: np.ndarray) -> np.ndarray:
    """Linear interpolation by position; leading gaps take the median, trailing the last value."""
    x = values.astype(float).copy()
    known = ~np.isnan(x)
    if not known.any():
        return x
    idx = np.arange(len(x))
    first, last = idx[known][0], idx[known][-1]
    x[first:last + 1] = np.interp(idx[first:last + 1], idx[known], x[known])
    x[last + 1:] = x[last]
    x[:first] = np.median(x[known])
    return x


def fit_arima(x: np.ndarray, p: int = 3, q: int = 1, long_ar: int = 8):
    """(phi, theta, residuals of the differenced series) or None when the fit fails."""
    y = np.diff(x)
    m = min(long_ar, max(p + q, len(y) // 3))
    if len(y) < m + p + q + 3:
        return None
    lags = np.column_stack([y[m - i - 1:len(y) - i - 1] for i in range(m)])
    coef, *_ = np.linalg.lstsq(lags, y[m:], rcond=None)
    e = np.zeros_like(y)
    e[m:] = y[m:] - lags @ coef
    start = m + max(p, q)
    if len(y) - start < p + q + 1:
        return None
    design = np.column_stack([y[start - i - 1:len(y) - i - 1] for i in range(p)]
                             + [e[start - j - 1:len(y) - j - 1] for j in range(q)])
    params, *_ = np.linalg.lstsq(design, y[start:], rcond=None)
    if not np.all(np.isfinite(params)):
        return None
    phi, theta = params[:p], params[p:]
    roots = np.roots(np.concatenate([[1.0], -phi]))
    if np.any(np.abs(roots) >= 1.0) or np.any(np.abs(theta) >= 1.0):
        return None
    resid = np.zeros_like(y)
    for t in range(len(y)):
        ar = sum(phi[i] * y[t - i - 1] for i in range(p) if t - i - 1 >= 0)
        ma = sum(theta[j] * resid[t - j - 1] for j in range(q) if t - j - 1 >= 0)
        resid[t] = y[t] - ar - ma
    return phi, theta, y, resid


def forecast_arima(x: np.ndarray, steps: int, p: int = 3, q: int = 1):
    """Level forecasts for ``steps`` months after the history, or None."""
    fit = fit_arima(x, p, q)
    if fit is None:
        return None
    phi, theta, y, resid = fit
    ys, es = list(y), list(resid)
    level = x[-1]
    out = []
    for _ in range(steps):
        step = sum(phi[i] * ys[-i - 1] for i in range(p)) + sum(theta[j] * es[-j - 1] for j in range(q))
        ys.append(step)
        es.append(0.0)
        level = level + step
        out.append(level)
    return np.array(out)


def arima_feature(series: DataFrame, cutoff, max_date, value: str = "value",
                  keys: list[str] = ["org_unit", "product"], min_rows: int = 6) -> DataFrame:
    """Per series and month from ``cutoff`` through ``max_date``: the ARIMA(3,1,1)
    forecast fitted on the months before the cutoff (monthly grid, gaps interpolated),
    or the training mean when the series has fewer than ``min_rows`` training months or
    the fit fails."""
    cut = pd.Timestamp(cutoff)
    end = pd.Timestamp(max_date)
    months = pd.date_range(cut, end, freq="MS")
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("date", T.DateType()), T.StructField("arima", T.DoubleType()),
                                        T.StructField("fallback", T.BooleanType())])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        dates = pd.to_datetime(pdf["date"])
        train = pdf[dates < cut]
        out_keys = {k: pdf[k].iloc[0] for k in keys}
        if len(train):
            grid = pd.date_range(pd.to_datetime(train["date"]).min(), cut - pd.offsets.MonthBegin(1), freq="MS")
            hist = train.set_index(pd.to_datetime(train["date"]))[value].astype(float).reindex(grid).to_numpy()
        else:
            hist = np.array([])
        mean = float(np.nanmean(hist)) if len(hist) and not np.all(np.isnan(hist)) else np.nan
        pred, fallback = None, True
        if np.sum(~np.isnan(hist)) >= min_rows:
            filled = _fill_history(hist)
            try:
                pred = forecast_arima(filled, len(months))
            except (np.linalg.LinAlgError, ValueError):
                pred = None
            fallback = pred is None
        values = pred if pred is not None else np.full(len(months), mean)
        frame = pd.DataFrame({"date": [m.date() for m in months], "arima": values, "fallback": fallback})
        for k, v in out_keys.items():
            frame[k] = v
        return frame[[f.name for f in schema.fields]]

    return series.groupBy(*keys).applyInPandas(per_series, schema)
