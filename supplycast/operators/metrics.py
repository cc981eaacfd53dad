"""Forecast error measures. p is the prediction and y the actual throughout.

All measures are aggregates with optional grouping keys. Medians over whole products
use ``grouped_quantiles`` so that no group is gathered into one task.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.operators.stats import grouped_quantiles


def scored_forecasts(forecasts: DataFrame) -> DataFrame:
    """Stored forecasts with an actual: p = mean of the tree predictions, y = target.

    Copies of a row (same facility, product and date) count once.
    """
    f = forecasts.dropDuplicates(["hf_pk", "product", "date"]).filter(F.col("target").isNotNull())
    total = F.aggregate("tree_demand", F.lit(0.0), lambda acc, x: acc + x)
    return f.select("hf_pk", "product", "date",
                    F.try_divide(total, F.size("tree_demand").cast("double")).alias("p"),
                    F.col("target").alias("y"))


def _median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    return grouped_quantiles(df, keys, value, {name: 0.5})


def ape(scored: DataFrame, zero: str = "drop") -> DataFrame:
    """abs(p - y) / abs(y) per row; rows with y = 0 are dropped or divided by 1."""
    if zero not in ("drop", "one"):
        raise ValueError("zero must be 'drop' or 'one'")
    y = F.col("y")
    denom = F.when(y == 0, F.lit(1.0)).otherwise(F.abs(y))
    rows = scored.filter(y != 0) if zero == "drop" else scored
    return rows.withColumn("ape", F.abs(F.col("p") - y) / denom)


def wmape(scored: DataFrame, keys: list[str] = ["product"]) -> DataFrame:
    """Sum of abs(y - p) over the sum of y (a ratio); null when the sum of y is 0."""
    agg = scored.groupBy(*keys).agg(F.sum(F.abs(F.col("y") - F.col("p"))).alias("_e"),
                                    F.sum("y").alias("_y"))
    return agg.select(*keys, F.when(F.col("_y") != 0, F.col("_e") / F.col("_y")).alias("wmape"))


def forecast_metrics(scored: DataFrame, keys: list[str] = ["product"]) -> DataFrame:
    """MAE, median AE, MSE, RMSE, R2, median and mean APE (y != 0) and WMAPE per group."""
    err = F.col("p") - F.col("y")
    rows = scored.withColumns({
        "_ae": F.abs(err),
        "_ape": F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))})
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_ae").alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("y").alias("_vy"),
        F.avg("_ape").alias("mean_ape"),
        F.sum("_ae").alias("_sae"), F.sum("y").alias("_sy"))
    med = grouped_quantiles(rows, keys, "_ae", {"median_ae": 0.5})
    med_ape = grouped_quantiles(rows, keys, "_ape", {"median_ape": 0.5})
    sst = F.col("_vy") * F.col("n")
    out = base.join(med, keys, "left").join(med_ape, keys, "left")
    return out.select(
        *keys, "n", "mae", "median_ae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(sst != 0, 1 - F.col("_sse") / sst).alias("r2"),
        "median_ape", "mean_ape",
        F.when(F.col("_sy") != 0, F.col("_sae") / F.col("_sy")).alias("wmape"))


def median_ape(scored: DataFrame, keys: list[str] = ["product"], check_whole: bool = True) -> DataFrame:
    """Median APE over rows with y != 0; refuses actuals that are not whole numbers."""
    if check_whole:
        frac = scored.agg(F.sum(F.col("y") - F.floor("y")).alias("f")).first()["f"]
        if frac is not None and frac != 0:
            raise ValueError("actual demand must be whole numbers (fractional parts sum to "
                             f"{frac})")
    return _median(ape(scored), keys, "ape", "median_ape")


def array_quantile(values: Column, p: float) -> Column:
    """The ``p`` quantile of an array of numbers, by linear interpolation between order statistics."""
    ranked, at = F.array_sort(values), (F.size(values) - 1) * p
    low = F.get(ranked, F.floor(at).cast("int"))
    return low + (at - F.floor(at)) * (F.get(ranked, F.ceil(at).cast("int")) - low)


def forecast_calibration(rows: DataFrame, percents: list[int]) -> DataFrame:
    """Per product and percent: the share of actual demands at or below that point of the demand
    distribution behind the plan (normal, at least 0) and of the tree predictions.

    ``rows`` have ``target``, ``mu``, ``sigma`` and ``tree_demand``. A well-calibrated share is near
    percent / 100.
    """
    points = [F.struct(F.lit(p).alias("percent"), F.greatest(F.lit(0.0), F.col("mu") + F.col("sigma") * NormalDist().inv_cdf(p / 100)).alias("plan_q"),
                       array_quantile(F.col("tree_demand"), p / 100).alias("tree_q")) for p in percents]
    share = lambda q: F.avg((F.round("target", 6) <= F.round(q, 6)).cast("double"))
    return (rows.filter("target is not null").select("product", "target", F.inline(F.array(*points)))
            .groupBy("product", "percent").agg(F.count("*").alias("n"), share("plan_q").alias("plan_share"), share("tree_q").alias("tree_share")))


def scaled_mae(scored: DataFrame, keys: list[str] = ["product"]) -> DataFrame:
    """Mean absolute error divided by the mean actual; null when that mean is 0."""
    agg = scored.groupBy(*keys).agg(F.avg(F.abs(F.col("p") - F.col("y"))).alias("_mae"),
                                    F.avg("y").alias("_my"))
    return agg.select(*keys, F.when(F.col("_my") != 0, F.col("_mae") / F.col("_my")).alias("scaled_mae"))


def asymmetric_ape(scored: DataFrame, keys: list[str] = ["product"], under_factor: float = 0.2,
                   zero: str = "drop") -> DataFrame:
    """Median APE after scaling each under-prediction by ``under_factor`` (enlarging its error)."""
    p, y = F.col("p"), F.col("y")
    p2 = F.when(p < y, p * under_factor).otherwise(p)
    denom = F.when(y == 0, F.lit(1.0)).otherwise(F.abs(y))
    rows = scored.filter(y != 0) if zero == "drop" else scored
    rows = rows.withColumn("_term", F.abs(p2 - y) / denom)
    return _median(rows, keys, "_term", "asymmetric_ape")


def over_under(scored: DataFrame, keys: list[str] = ["product"]) -> DataFrame:
    """Per group and direction: row count and median signed relative error (y != 0 only)."""
    p, y = F.col("p"), F.col("y")
    rows = (scored.filter(p != y)
                  .withColumn("direction", F.when(p > y, "over").otherwise("under"))
                  .withColumn("_rel", F.when(y != 0, (p - y) / y)))
    counts = rows.groupBy(*keys, "direction").agg(F.count(F.lit(1)).alias("n_rows"))
    med = _median(rows, keys + ["direction"], "_rel", "median_rel_error")
    return counts.join(med, keys + ["direction"], "left")


def split_metrics(scored: DataFrame, cutoff: str = "2022-01-01") -> DataFrame:
    """R2, RMSE and median APE on rows before ``cutoff`` (train) and from it on (val)."""
    rows = scored.withColumn("split", F.when(F.col("date") < F.lit(cutoff).cast("date"),
                                             "train").otherwise("val"))
    m = forecast_metrics(rows, ["split"])
    return m.select("split", "n", "r2", "rmse", "median_ape")


def error_by_category(scored_with_baseline: DataFrame, threshold: float = 1.0,
                      keys: list[str] = ["category"]) -> DataFrame:
    """Median APE of the model (p) and the baseline (b) where y >= threshold, per group."""
    y = F.col("y")
    rows = (scored_with_baseline.filter(y >= threshold)
            .withColumns({"_m": F.abs(F.col("p") - y) / y, "_b": F.abs(F.col("b") - y) / y}))
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    m = _median(rows, keys, "_m", "model_median_ape")
    b = _median(rows, keys, "_b", "baseline_median_ape")
    return n.join(m, keys, "left").join(b, keys, "left")


def baseline_improvement(scored_with_baseline: DataFrame, threshold: float = 0.0,
                         keys: list[str] = ["product"]) -> DataFrame:
    """Per group: model and baseline median APE in percent, and the relative gain.

    The gain compares the truncated percentages; it is null when the truncated baseline
    is 0. ``overall_baseline_pct`` is the baseline's median APE over all kept rows.
    """
    y = F.col("y")
    rows = (scored_with_baseline.filter(y > threshold)
            .withColumns({"_m": F.abs(F.col("p") - y) / y, "_b": F.abs(F.col("b") - y) / y,
                          "_all": F.lit(1)}))
    m = _median(rows, keys, "_m", "_mm")
    b = _median(rows, keys, "_b", "_bm")
    overall = _median(rows, ["_all"], "_b", "_om")
    out = m.join(b, keys, "inner").withColumn("_all", F.lit(1)) \
           .join(F.broadcast(overall), "_all", "left")
    model_pct, base_pct = 100 * F.col("_mm"), 100 * F.col("_bm")
    tb = F.when(base_pct >= 0, F.floor(base_pct)).otherwise(F.ceil(base_pct)).cast("double")
    tm = F.when(model_pct >= 0, F.floor(model_pct)).otherwise(F.ceil(model_pct)).cast("double")
    return out.select(*keys, model_pct.alias("model_pct"), base_pct.alias("baseline_pct"),
                      F.when(tb != 0, (tb - tm) / tb).alias("improvement"),
                      (100 * F.col("_om")).alias("overall_baseline_pct"))
