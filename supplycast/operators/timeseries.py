"""Calendar aggregation, gap filling, completeness and time splits of panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplycast.operators.features import SERIES_KEYS


def period_label(date: Column, frequency: str) -> Column:
    """Period label: month start (MS), month end (M) or the Sunday closing the week (W)."""
    if frequency == "MS":
        return F.trunc(date, "month")
    if frequency == "M":
        return F.last_day(date)
    if frequency == "W":
        return F.next_day(F.date_sub(date, 1), "Sun")
    raise ValueError("frequency must be MS, M or W")


def resample(df: DataFrame, value: str = "value", keys: list[str] = SERIES_KEYS, frequency: str = "MS",
             stat: str = "sum", date: str = "date") -> DataFrame:
    """Sum (0 when all null) or non-null count per group and calendar period."""
    if stat == "sum":
        agg = F.coalesce(F.sum(value), F.lit(0.0))
    elif stat == "count":
        agg = F.count(value).cast("double")
    else:
        raise ValueError("stat must be sum or count")
    return (df.withColumn("period", period_label(F.col(date), frequency))
              .groupBy(*keys, "period").agg(agg.alias("value")))


def fill_gaps(df: DataFrame, value: str = "value", keys: list[str] = SERIES_KEYS, date: str = "date",
              to_end: bool = False) -> DataFrame:
    """One row per series and month from its first month to its last (or the table's last).

    Each row emits itself and the missing months up to the next row of its series, so
    the grid is built with one window and no join. Added months have a null value.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    df = df.withColumn("_next", F.add_months(F.lead(date, 1).over(w), -1))
    nxt = F.col("_next")
    if to_end:
        last = df.agg(F.max(date).alias("_last")).withColumn("_one", F.lit(1))
        df = df.withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one", "inner").drop("_one")
        end = F.coalesce(nxt, F.col("_last"))
    else:
        end = F.coalesce(nxt, F.col(date))
    months = F.sequence(F.col(date), F.greatest(end, F.col(date)), F.expr("interval 1 month"))
    out = df.withColumn("_m", F.explode(months))
    others = [c for c in df.columns if c not in keys and c not in (date, "_last", "_next")]
    filled = {c: F.when(F.col("_m") == F.col(date), F.col(c)) for c in others}
    return out.withColumns(filled).select(*keys, F.col("_m").alias(date), *others)


def incomplete_period(reports: DataFrame, ts: str = "stored_at", frequency: str = "MS",
                      grace_days: int = 5) -> DataFrame:
    """Start of the latest period if it is still incomplete, else null (one row).

    Monthly: the month of the latest timestamp t is complete if t + grace days falls in
    a later month. Weekly (Monday start): complete from Friday on. Days are UTC days.
    """
    t = F.to_date(F.to_utc_timestamp(F.max(ts), F.current_timezone()))
    if frequency in ("MS", "M"):
        done = F.trunc(F.date_add(t, grace_days), "month") > F.trunc(t, "month")
        start = F.trunc(t, "month")
    elif frequency == "W":
        done = F.weekday(t) >= 4
        start = F.date_sub(t, F.weekday(t))
    else:
        raise ValueError("frequency must be MS, M or W")
    return reports.agg(F.when(~done, start).alias("incomplete_start")) \
                  .select(F.lit(frequency).alias("frequency"), "incomplete_start")


def split_periods(df: DataFrame, latest, step: str = "1M", n_test: int = 2, n_val: int = 2,
                  date: str = "date") -> DataFrame:
    """Label rows train / val / test by counting periods back from the latest date.

    a = m - u*(n_test + n_val - 1), b = m - u*n_test; train < a <= val <= b < test.
    Steps: 1M, 2M (months) or 7D, 14D (days).
    """
    m = F.lit(latest).cast("date")
    if step in ("1M", "2M", "MS", "M"):
        u = 2 if step == "2M" else 1
        a = F.add_months(m, -u * (n_test + n_val - 1))
        b = F.add_months(m, -u * n_test)
    elif step in ("7D", "14D", "W", "2W"):
        u = 14 if step in ("14D", "2W") else 7
        a = F.date_sub(m, u * (n_test + n_val - 1))
        b = F.date_sub(m, u * n_test)
    else:
        raise ValueError("step must be 1M, 2M, 7D or 14D")
    d = F.col(date)
    return df.withColumn("split", F.when(d < a, "train").when(d <= b, "val").otherwise("test"))


def split_origins(labelled: DataFrame, test_month, lead: int = 1, date: str = "date",
                  target: str = "target") -> DataFrame:
    """Train rows (date + lead-1 months before the test month, target known) and the
    test month's rows; other rows are left out."""
    m = F.lit(test_month).cast("date")
    d = F.col(date)
    train = (F.add_months(d, lead - 1) < m) & F.col(target).isNotNull()
    split = F.when(d == m, "test").when(train, "train")
    return labelled.withColumn("split", split).filter(F.col("split").isNotNull())


def sum_rollup(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sums (0 when all null) of the value columns and the row count per key group."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in values],
                                 F.count(F.lit(1)).alias("n_rows"))
