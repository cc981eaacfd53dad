"""Error measures of the stored forecasts (``tree_forecasts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycast.operators import metrics as M
from supplycast.operators.allocation import demand_distribution
from supplycast.sources.tables import Tables


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return M.scored_forecasts(Tables(spark, root).tree_forecasts)


def ape(spark: SparkSession, root: str, zero: str = "drop") -> DataFrame:
    """Absolute percentage error of each stored forecast row."""
    return M.ape(_scored(spark, root), zero).select("hf_pk", "product", "date", "ape")


def wmape(spark: SparkSession, root: str) -> DataFrame:
    """Weighted absolute percentage error per product."""
    return M.wmape(_scored(spark, root))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Standard error summary per product."""
    return M.forecast_metrics(_scored(spark, root))


def median_ape(spark: SparkSession, root: str) -> DataFrame:
    """Median APE per product; fails when actuals are not whole numbers."""
    return M.median_ape(_scored(spark, root))


def forecast_calibration(spark: SparkSession, root: str, percents: tuple[int, ...] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Whether actual demand falls within the distributions behind the plan as often as it should."""
    t = Tables(spark, root)
    return M.forecast_calibration(demand_distribution(t.tree_forecasts, t.demand_spread), list(percents))


def scaled_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error scaled by the product's mean demand."""
    return M.scaled_mae(_scored(spark, root))


def asymmetric_ape(spark: SparkSession, root: str) -> DataFrame:
    """Median APE that penalises under-forecasts."""
    return M.asymmetric_ape(_scored(spark, root))


def over_under(spark: SparkSession, root: str) -> DataFrame:
    """Counts and median relative error of over- and under-forecasts per product."""
    return M.over_under(_scored(spark, root))


def split_metrics(spark: SparkSession, root: str, cutoff: str = "2022-01-01") -> DataFrame:
    """R2, RMSE and median APE on the months before and after a cutoff."""
    return M.split_metrics(_scored(spark, root), cutoff)


def _scored_with_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Scored forecasts with the reported 3-month average as baseline b and the category."""
    from pyspark.sql import functions as F

    from supplycast.operators.common import broadcast_if_small
    from supplycast.plans.panel import reported_average

    base = (reported_average(spark, root, 3).filter(F.col("value").isNotNull())
            .select("hf_pk", "product", "date", F.col("value").alias("b")))
    meds = Tables(spark, root).medicines.select(F.col("product_code").alias("product"), "category")
    return (_scored(spark, root).join(base, ["hf_pk", "product", "date"], "inner")
            .join(broadcast_if_small(meds), "product", "left"))


def error_by_category(spark: SparkSession, root: str, threshold: float = 1.0) -> DataFrame:
    """Median APE of the forecast and of the reported average, per product category."""
    return M.error_by_category(_scored_with_baseline(spark, root), threshold)


def baseline_improvement(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Per product, the forecast's improvement over the reported 3-month average."""
    return M.baseline_improvement(_scored_with_baseline(spark, root), threshold)
