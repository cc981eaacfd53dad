"""Series features and splits over the clean ledger's dispensed quantities.

The series are keyed by reporting facility and product, one row per month. Jobs that
need a cutoff or a test month take it as an argument; by default it is the month two
months before the latest ledger month, so the last months act as the hold-out.
"""

from __future__ import annotations

from datetime import date as _date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.functions.columns import product_list
from supplycast.operators import features as FE
from supplycast.operators import ledger as L
from supplycast.operators import quality as Q
from supplycast.operators import timeseries as TS
from supplycast.plans.ledger import clean_ledger
from supplycast.sources.tables import Tables

KEYS = ["org_unit", "product", "date"]


def series_values(spark: SparkSession, root: str) -> DataFrame:
    """org_unit, product, date, value: dispensed per facility, product and month (0 if null)."""
    return clean_ledger(spark, root).groupBy(*KEYS) \
        .agg(F.coalesce(F.sum("dispensed"), F.lit(0.0)).alias("value"))


def latest_month(df: DataFrame, date: str = "date") -> _date:
    return df.agg(F.max(date)).first()[0]


def default_cutoff(df: DataFrame, months_back: int = 2) -> str:
    """The month ``months_back`` months before the latest month, as yyyy-MM-dd."""
    last = latest_month(df)
    y, m = divmod(last.year * 12 + last.month - 1 - months_back, 12)
    return _date(y, m + 1, 1).isoformat()


def expanding_stat(spark: SparkSession, root: str, stat: str = "mean") -> DataFrame:
    """Running mean (or sum, std, count) of each series up to and including each month."""
    return FE.expanding_stat(series_values(spark, root), stat=stat).select(*KEYS, "value")


def rolling_stat(spark: SparkSession, root: str, k: int = 3, stat: str = "mean") -> DataFrame:
    """Trailing mean (or sum, std, count) of each series over its last k rows."""
    return FE.rolling_stat(series_values(spark, root), k=k, stat=stat).select(*KEYS, "value")


def lag_features(spark: SparkSession, root: str, k: int = 6, fill="mean") -> DataFrame:
    """Values 1..k rows earlier, missing lags filled with the running mean."""
    out = FE.lag_features(series_values(spark, root), k=k, fill=fill)
    return out.select(*KEYS, *[f"lag_{j}" for j in range(1, k + 1)])


def lag_median_filled(spark: SparkSession, root: str, cutoff: str | None = None,
                      max_date: str | None = None) -> DataFrame:
    """Three lags and their mean; lags before a series starts take its median."""
    values = series_values(spark, root)
    max_date = max_date or latest_month(values).isoformat()
    cutoff = cutoff or default_cutoff(values)
    out = FE.lag_median_filled(values, cutoff, max_date)
    return out.select(*KEYS, "lag_1", "lag_2", "lag_3", "lag_mean")


def lagged_slope(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Smoothed slope over k rows, and the same slope one row back."""
    return FE.lagged_slope(series_values(spark, root), k=k).select(*KEYS, "slope", "lagged_slope")


def lead_label(spark: SparkSession, root: str, lead: int = 1, align: str = "rows") -> DataFrame:
    """The value ``lead`` rows (or calendar months) ahead, as the training target."""
    return FE.lead_label(series_values(spark, root), lead=lead, align=align).select(*KEYS, "target")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, weekday (Monday = 0) and ISO week of each ledger month."""
    return FE.calendar_parts(clean_ledger(spark, root).select(*KEYS)) \
        .select(*KEYS, "year", "month", "dayofweek", "weekofyear")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One indicator column per product code on each ledger row."""
    codes = [c for c, _ in product_list(Tables(spark, root).medicines)]
    return FE.one_hot(clean_ledger(spark, root).select(*KEYS), codes)


def fill_gaps(spark: SparkSession, root: str, to_end: bool = False) -> DataFrame:
    """One row per series and month from the series' first month, skipped months null."""
    ledger = clean_ledger(spark, root).select(*KEYS, "dispensed")
    return TS.fill_gaps(ledger, value="dispensed", to_end=to_end)


def impute_median(spark: SparkSession, root: str, cutoff: str | None = None, min_sample: int = 10) -> DataFrame:
    """Fill skipped months before a cutoff with the series median, in series of more than
    ``min_sample`` reported months before it."""
    grid = fill_gaps(spark, root)
    cutoff = cutoff or default_cutoff(grid)
    return Q.impute_median(grid, cutoff, value="dispensed", min_sample=min_sample) \
        .select(*KEYS, "dispensed", "filled")


def impute_linear(spark: SparkSession, root: str, cutoff: str | None = None, min_sample: int = 10) -> DataFrame:
    """Fill skipped months before a cutoff by linear interpolation, in series of more than
    ``min_sample`` reported months before it."""
    grid = fill_gaps(spark, root)
    cutoff = cutoff or default_cutoff(grid)
    return Q.impute_linear(grid, cutoff, value="dispensed", min_sample=min_sample) \
        .select(*KEYS, "dispensed", "filled")


def resample(spark: SparkSession, root: str, frequency: str = "MS", stat: str = "sum") -> DataFrame:
    """Total (or count) dispensed per facility, product and calendar period."""
    ledger = clean_ledger(spark, root).select(*KEYS, F.col("dispensed").alias("value"))
    return TS.resample(ledger, frequency=frequency, stat=stat)


def split_periods(spark: SparkSession, root: str, step: str = "1M", n_test: int = 2, n_val: int = 2) -> DataFrame:
    """train / val / test label of each ledger row, counting periods back from the latest."""
    ledger = clean_ledger(spark, root).select(*KEYS)
    return TS.split_periods(ledger, latest_month(ledger), step, n_test, n_val)


def split_origins(spark: SparkSession, root: str, test_month: str | None = None, lead: int = 1) -> DataFrame:
    """Train and test rows for one forecast origin with calendar-aligned labels."""
    labelled = FE.lead_label(series_values(spark, root), lead=lead, align="calendar")
    test_month = test_month or default_cutoff(labelled)
    return TS.split_origins(labelled, test_month, lead).select(*KEYS, "target", "split")


def pooled_rolling(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Rolling mean of each product's national monthly total on every facility row."""
    return FE.pooled_rolling(series_values(spark, root), k=k).select(*KEYS, "pooled_mean")


def train_group_stats(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Per-product and per-series training statistics attached to every row."""
    values = series_values(spark, root)
    cutoff = cutoff or default_cutoff(values)
    return FE.train_group_stats(values, cutoff).select(
        *KEYS, "product_mean", "series_mean", "series_std", "series_count")


def series_summary(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Statistical summary of each series' training history, attached to its rows."""
    values = series_values(spark, root)
    cutoff = cutoff or default_cutoff(values)
    out = FE.series_summary(values, cutoff)
    return out.select(*KEYS, "v_sum", "v_median", "v_mean", "v_length", "v_std", "v_var", "v_rms",
                      "v_max", "v_absmax", "v_min")


def oversample(spark: SparkSession, root: str, p: float = 0.9, copies: int = 1) -> DataFrame:
    """Rows once, plus extra copies of rows at or above the p quantile of demand."""
    ledger = clean_ledger(spark, root).select(*KEYS, "dispensed")
    return FE.oversample(ledger, "dispensed", p, copies).select(*KEYS, "dispensed", F.col("copy").cast("int"))


def oversample_by_group(spark: SparkSession, root: str, p: float = 0.9, copies: int = 1,
                        group: str = "product") -> DataFrame:
    """As ``oversample`` with one threshold per product."""
    ledger = clean_ledger(spark, root).select(*KEYS, "dispensed")
    return FE.oversample(ledger, "dispensed", p, copies, [group]) \
        .select(*KEYS, "dispensed", F.col("copy").cast("int"))


def consumption_vs_reported_average(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """A facility's own 3-month mean consumption against the 3-month average it reported."""
    t = Tables(spark, root)
    products = product_list(t.medicines)
    cells = L.report_cells(t.stock_reports, t.data_elements, products)
    expected = F.lit(None).cast("string")
    for code, name in products:
        expected = F.when(F.col("product") == code,
                          F.lit(f"Average Monthly Consumption for {name}- {months} Months")).otherwise(expected)
    reported = (cells.filter(F.col("element") == expected)
                     .groupBy(*KEYS).agg(F.avg("number").alias("reported"))
                     .filter(F.col("reported").isNotNull()))
    ledger = Q.trailing_calendar_mean(clean_ledger(spark, root).select(*KEYS, "dispensed"), "dispensed", months)
    out = ledger.join(reported, KEYS, "inner")
    return out.select(*KEYS, "computed", "reported", (F.col("reported") - F.col("computed")).alias("diff"))


def incomplete_period(spark: SparkSession, root: str, frequency: str = "MS") -> DataFrame:
    """Whether the latest report month (or week, frequency W) is still incomplete."""
    return TS.incomplete_period(Tables(spark, root).stock_reports.select("stored_at"), frequency=frequency)


def arima_feature(spark: SparkSession, root: str, cutoff: str | None = None,
                  max_date: str | None = None) -> DataFrame:
    """ARIMA(3,1,1) forecast per series for each month from the cutoff to the max date,
    fitted on the months before the cutoff, with the training mean as fallback."""
    from supplycast.operators.arima import arima_feature as fit
    values = series_values(spark, root)
    max_date = max_date or latest_month(values).isoformat()
    cutoff = cutoff or default_cutoff(values)
    return fit(values, cutoff, max_date)
