"""Time-series features of a panel: many short series, one row per series and month.

All per-series work uses windows partitioned by the series keys and ordered by date,
so one shuffle by series key serves every feature; frames are row frames unless a
calendar frame is named. Nothing is computed per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplycast.operators.common import broadcast_if_small
from supplycast.operators.stats import grouped_quantiles

SERIES_KEYS = ["org_unit", "product"]
STATS = ("mean", "sum", "std", "count")


def _w(keys: list[str], date: str = "date"):
    return Window.partitionBy(*keys).orderBy(date)


def _stat(stat: str, value: Column, frame) -> Column:
    if stat == "mean":
        return F.avg(value).over(frame)
    if stat == "sum":
        return F.sum(value).over(frame)
    if stat == "std":
        return F.stddev_samp(value).over(frame)
    if stat == "count":
        return F.count(value).over(frame)
    raise ValueError(f"unknown statistic {stat!r}; use one of {STATS}")


def month_index(date: Column | str) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 12 + F.month(d) - 1


def expanding_stat(df: DataFrame, value: str = "value", stat: str = "mean",
                   keys: list[str] = SERIES_KEYS, date: str = "date", out: str = "value") -> DataFrame:
    """Running statistic of each series over all rows up to and including the current one."""
    frame = _w(keys, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = _stat(stat, F.col(value), frame)
    return df.withColumn(out, result.cast("double"))


def rolling_stat(df: DataFrame, k: int = 3, value: str = "value", stat: str = "mean",
                 keys: list[str] = SERIES_KEYS, date: str = "date", out: str = "value") -> DataFrame:
    """Trailing statistic over the current row and up to k-1 rows before it.

    One row suffices; a sample std of a single row (null) becomes 0.
    """
    frame = _w(keys, date).rowsBetween(1 - k, Window.currentRow)
    result = _stat(stat, F.col(value), frame)
    if stat == "std":
        result = F.coalesce(result, F.lit(0.0))
    return df.withColumn(out, result.cast("double"))


def lag_features(df: DataFrame, k: int = 6, value: str = "value", fill: str | float | None = "mean",
                 keys: list[str] = SERIES_KEYS, date: str = "date", prefix: str = "lag_") -> DataFrame:
    """Columns lag_1..lag_k: the value j rows earlier in the series.

    A null lag takes the row's expanding mean (including the current row) when
    ``fill='mean'``, the constant when ``fill`` is a number, or stays null for None.
    """
    w = _w(keys, date)
    if fill == "mean":
        filler = F.avg(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elif fill is None:
        filler = None
    else:
        filler = F.lit(float(fill))
    cols = {}
    for j in range(1, k + 1):
        lagged = F.lag(value, j).over(w)
        cols[f"{prefix}{j}"] = (F.coalesce(lagged, filler) if filler is not None else lagged).cast("double")
    return df.withColumns(cols)


def lag_median_filled(df: DataFrame, cutoff: str, max_date: str, value: str = "value",
                      keys: list[str] = SERIES_KEYS, date: str = "date", n_lags: int = 3) -> DataFrame:
    """Three lags and their mean; lags before the series start take its median.

    The median leaves out the last g rows of the series, g = floor(days from cutoff to
    max_date / 30) + 1. Any other null lag becomes 0.
    """
    from datetime import date as _date
    g = (_date.fromisoformat(max_date) - _date.fromisoformat(cutoff)).days // 30 + 1
    w = _w(keys, date)
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    base = df.withColumns({"_rn": rn, "_n": n})
    med = (base.filter(F.col("_rn") <= F.col("_n") - g)
               .groupBy(*keys).agg(F.median(value).alias("_med")))
    base = base.join(med, keys, "left")
    cols = {}
    for j in range(1, n_lags + 1):
        lagged = F.lag(value, j).over(w)
        before_start = F.col("_rn") <= j
        cols[f"lag_{j}"] = F.when(before_start, F.coalesce(F.col("_med"), F.lit(0.0))) \
                            .otherwise(F.coalesce(lagged, F.lit(0.0))).cast("double")
    out = base.withColumns(cols)
    mean = sum((F.col(f"lag_{j}") for j in range(1, n_lags + 1)), F.lit(0.0)) / n_lags
    return out.withColumn("lag_mean", mean).drop("_rn", "_n", "_med")


def smoothed_slope(df: DataFrame, k: int = 3, value: str = "value", keys: list[str] = SERIES_KEYS,
                   date: str = "date", out: str = "slope") -> DataFrame:
    """(x[t] - x[t-k]) / k over rows of the series; 0 where t-k is before the start."""
    lagged = F.lag(value, k).over(_w(keys, date))
    return df.withColumn(out, F.coalesce((F.col(value) - lagged) / k, F.lit(0.0)))


def lagged_slope(df: DataFrame, k: int = 3, value: str = "value", keys: list[str] = SERIES_KEYS,
                 date: str = "date") -> DataFrame:
    """``slope`` and ``lagged_slope``: the slope of the series shifted one row back.

    The shifted series repeats its first value, so its first k slopes are 0 too.
    """
    w = _w(keys, date)
    shifted = F.coalesce(F.lag(value, 1).over(w), F.col(value))
    out = smoothed_slope(df.withColumn("_shift", shifted), k, value, keys, date, "slope")
    lag_shift = F.lag("_shift", k).over(w)
    return out.withColumn("lagged_slope", F.coalesce((F.col("_shift") - lag_shift) / k, F.lit(0.0))) \
              .drop("_shift")


def calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """year, month, day of week (Monday = 0) and ISO week number of ``date``."""
    d = F.col(date)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "dayofweek": F.weekday(d),
                           "weekofyear": F.weekofyear(d)})


def lead_label(df: DataFrame, lead: int = 1, value: str = "value", align: str = "rows",
               keys: list[str] = SERIES_KEYS, date: str = "date", out: str = "target") -> DataFrame:
    """The value ``lead`` rows later (align='rows') or dated exactly ``lead`` months later.

    Calendar alignment needs no join: series dates are distinct months, so a row dated
    ``lead`` months later is at most ``lead`` rows ahead.
    """
    w = _w(keys, date)
    if align == "rows":
        target = F.lead(value, lead).over(w)
    elif align == "calendar":
        wanted = F.add_months(F.col(date), lead)
        target = F.lit(None).cast("double")
        for i in range(lead, 0, -1):
            target = F.when(F.lead(date, i).over(w) == wanted, F.lead(value, i).over(w)).otherwise(target)
    else:
        raise ValueError("align must be 'rows' or 'calendar'")
    return df.withColumn(out, target.cast("double"))


def one_hot(df: DataFrame, codes: list[int], column: str = "product", prefix: str = "product_") -> DataFrame:
    """One 0/1 indicator per code; no level is dropped."""
    return df.withColumns({f"{prefix}{c}": F.when(F.col(column) == c, 1).otherwise(0) for c in codes})


def pooled_rolling(df: DataFrame, k: int = 3, value: str = "value", pool_keys: list[str] = ["product"],
                   date: str = "date", out: str = "pooled_mean") -> DataFrame:
    """Rolling mean of the pooled monthly total (e.g. a product's national total).

    Totals are 0 when all values are null. The pooled table has one row per pool key and
    month, so it is broadcast back onto the rows when it is provably small.
    """
    totals = df.groupBy(*pool_keys, date).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_total"))
    frame = Window.partitionBy(*pool_keys).orderBy(date).rowsBetween(1 - k, Window.currentRow)
    pooled = totals.select(*pool_keys, date, F.avg("_total").over(frame).alias(out))
    return df.join(broadcast_if_small(pooled), pool_keys + [date], "left")


def train_group_stats(df: DataFrame, cutoff: str, value: str = "value", keys: list[str] = SERIES_KEYS,
                      pool_keys: list[str] = ["product"], date: str = "date") -> DataFrame:
    """Statistics from rows before ``cutoff``, inner-joined to all rows of the series."""
    train = df.filter(F.col(date) < F.lit(cutoff).cast("date"))
    per_pool = train.groupBy(*pool_keys).agg(F.avg(value).alias("product_mean"))
    per_series = train.groupBy(*keys).agg(F.avg(value).alias("series_mean"),
                                          F.stddev_samp(value).alias("series_std"),
                                          F.count(value).alias("series_count"))
    return df.join(per_series, keys, "inner").join(broadcast_if_small(per_pool), pool_keys, "left")


def series_summary(df: DataFrame, cutoff: str, value: str = "value", keys: list[str] = SERIES_KEYS,
                   date: str = "date", prefix: str = "v_") -> DataFrame:
    """Per series before ``cutoff``: sum, median, mean, length, population std and variance,
    root mean square, max, absolute max and min; inner-joined back to the series' rows."""
    v = F.col(value)
    train = df.filter(F.col(date) < F.lit(cutoff).cast("date"))
    stats = train.groupBy(*keys).agg(
        F.sum(v).alias(f"{prefix}sum"), F.median(v).alias(f"{prefix}median"),
        F.avg(v).alias(f"{prefix}mean"), F.count(v).alias(f"{prefix}length"),
        F.stddev_pop(v).alias(f"{prefix}std"), F.var_pop(v).alias(f"{prefix}var"),
        F.sqrt(F.avg(v * v)).alias(f"{prefix}rms"), F.max(v).alias(f"{prefix}max"),
        F.max(F.abs(v)).alias(f"{prefix}absmax"), F.min(v).alias(f"{prefix}min"))
    return df.join(stats, keys, "inner")


def oversample(df: DataFrame, target: str = "value", p: float = 0.9, copies: int = 1,
               group: list[str] | None = None) -> DataFrame:
    """Every row once (copy 0) plus ``copies`` more of rows whose target is at or above
    the p quantile of non-null targets (overall, or within ``group``)."""
    keys = group or []
    tmp = df if keys else df.withColumn("_all", F.lit(1))
    gkeys = keys or ["_all"]
    thr = grouped_quantiles(tmp, gkeys, target, {"_thr": p})
    joined = tmp.join(broadcast_if_small(thr), gkeys, "left")
    high = F.coalesce(F.col(target) >= F.col("_thr"), F.lit(False))
    n_copies = F.when(high, F.lit(copies)).otherwise(F.lit(0))
    out = joined.withColumn("copy", F.explode(F.sequence(F.lit(0), n_copies)))
    return out.drop("_thr", *([] if keys else ["_all"]))


def encode_ordinal(df: DataFrame, columns: list[str]) -> DataFrame:
    """Code table (column, label, code): each label's 0-based rank among its column's
    sorted distinct labels (binary order); a null label has code -1."""
    parts = None
    for c in columns:
        labels = df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("label")).distinct()
        parts = labels if parts is None else parts.unionByName(labels)
    w = Window.partitionBy("column", F.col("label").isNull()).orderBy(F.col("label").cast("binary"))
    return parts.withColumn("code", F.when(F.col("label").isNull(), F.lit(-1))
                                     .otherwise(F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each text column by its code (decode with ``decode_codes``)."""
    out = df
    small = broadcast_if_small(codes)
    for c in columns:
        m = small.filter(F.col("column") == c).select(F.col("label").alias(c), F.col("code").alias("_code"))
        out = out.withColumnRenamed(c, "_text")
        out = out.join(m, F.col("_text").eqNullSafe(m[c]), "left").drop(c, "_text") \
                 .withColumn(c, F.coalesce(F.col("_code"), F.lit(-1))).drop("_code")
    return out.select(*df.columns)


def decode_codes(df: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """Turn codes back into their labels."""
    out = df
    small = broadcast_if_small(codes)
    for c in columns:
        m = small.filter(F.col("column") == c).select(F.col("code").alias(c), F.col("label").alias("_label"))
        out = out.join(m, c, "left").withColumn(c, F.col("_label")).drop("_label")
    return out.select(*df.columns)


def model_features(panel: DataFrame, keys: list[str], lead: int = 1, value: str = "quantity",
                   text_columns: list[str] = (), pool_keys: list[str] = ["product"],
                   codes: DataFrame | None = None) -> DataFrame:
    """The forecast feature table of a monthly panel.

    Per series (one window, one shuffle by series key): expanding mean, rolling means of
    2 to 6 rows, six lags filled with the expanding mean, rolling stds of 3 and 6 rows,
    the months reported so far and in the last 3, 6 and 12 rows, the slope over 3 rows; calendar parts of the month; rolling means of the pooled
    (per product) monthly total over 2 to 6 and 10 months; text columns replaced by
    codes. ``target`` is the value ``lead`` calendar months later (null if absent), and
    ``date`` then moves forward by ``lead``, so each row is dated by the month it
    forecasts.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    v = F.col(value)
    expanding = F.avg(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = {f"{value}_mean": expanding}
    for k in range(2, 7):
        cols[f"{value}_mean_{k}"] = F.avg(v).over(w.rowsBetween(1 - k, Window.currentRow))
    for j in range(1, 7):
        cols[f"lag_{j}"] = F.coalesce(F.lag(v, j).over(w), expanding)
    for k in (3, 6):
        cols[f"{value}_std_{k}"] = F.coalesce(F.stddev_samp(v).over(w.rowsBetween(1 - k, Window.currentRow)),
                                              F.lit(0.0))
    cols["months"] = F.count(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for k in (3, 6, 12):
        cols[f"months_{k}"] = F.count(v).over(w.rowsBetween(1 - k, Window.currentRow))
    cols["slope_3"] = F.coalesce((v - F.lag(v, 3).over(w)) / 3, F.lit(0.0))
    out = panel.withColumns(cols)
    out = lead_label(out, lead=lead, value=value, align="calendar", keys=keys)
    out = calendar_parts(out)
    totals = panel.groupBy(*pool_keys, "date").agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_total"))
    pw = Window.partitionBy(*pool_keys).orderBy("date")
    pooled = totals.select(*pool_keys, "date", *[
        F.avg("_total").over(pw.rowsBetween(1 - k, Window.currentRow)).alias(f"avg_per_product_{k}")
        for k in (2, 3, 4, 5, 6, 10)])
    out = out.join(broadcast_if_small(pooled), pool_keys + ["date"], "left")
    if text_columns:
        codes = codes if codes is not None else encode_ordinal(panel, list(text_columns))
        out = apply_codes(out, codes, list(text_columns))
    return out.withColumn("date", F.add_months("date", lead))
