"""Data-quality rules, masking and imputation of panel values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycast.operators.features import SERIES_KEYS


def impute_median(df: DataFrame, cutoff, value: str = "value", min_sample: int = 10,
                  keys: list[str] = SERIES_KEYS, date: str = "date") -> DataFrame:
    """Fill nulls dated before ``cutoff`` with the series' median of earlier values.

    Only series with more than ``min_sample`` non-null values before the cutoff are
    filled; ``filled`` marks the changed rows. Series are short (one row per month), so
    the median is a per-series window aggregate.
    """
    pre = F.col(date) < F.lit(cutoff).cast("date")
    whole = Window.partitionBy(*keys)
    pre_value = F.when(pre, F.col(value))
    n = F.count(pre_value).over(whole)
    med = F.median(pre_value).over(whole)
    fill = pre & F.col(value).isNull() & (n > min_sample)
    return (df.withColumns({"_fill": fill, "_med": med})
              .withColumn(value, F.when(F.col("_fill"), F.col("_med")).otherwise(F.col(value)))
              .withColumn("filled", F.col("_fill")).drop("_fill", "_med"))


def impute_linear(df: DataFrame, cutoff, value: str = "value", min_sample: int = 10,
                  keys: list[str] = SERIES_KEYS, date: str = "date") -> DataFrame:
    """Linear interpolation by row position between reported values before ``cutoff``.

    Leading nulls stay null and nulls after the last value take that value. Same gate
    as ``impute_median``.
    """
    pre = F.col(date) < F.lit(cutoff).cast("date")
    w = Window.partitionBy(*keys).orderBy(date)
    known = F.when(pre & F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value).alias("v")))
    base = df.withColumn("_pos", F.row_number().over(w).cast("double"))
    prev = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.first(known, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    n = F.count(F.when(pre, F.col(value))).over(Window.partitionBy(*keys))
    base = base.withColumns({"_prev": prev, "_next": nxt, "_n": n})
    interp = F.when(F.col("_next").isNull(), F.col("_prev.v")).otherwise(
        F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
        * (F.col("_pos") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p")))
    fill = pre & F.col(value).isNull() & (F.col("_n") > min_sample) & F.col("_prev").isNotNull()
    return (base.withColumn("filled", fill)
                .withColumn(value, F.when(F.col("filled"), interp).otherwise(F.col(value)))
                .drop("_pos", "_prev", "_next", "_n"))


def trailing_calendar_mean(df: DataFrame, value: str, months: int = 3, keys: list[str] = SERIES_KEYS,
                           date: str = "date", out: str = "computed") -> DataFrame:
    """Mean of ``value`` over the series' rows in the current and previous months-1 months."""
    idx = F.year(date) * 12 + F.month(date)
    w = Window.partitionBy(*keys).orderBy(idx).rangeBetween(1 - months, 0)
    return df.withColumn(out, F.avg(value).over(w))
