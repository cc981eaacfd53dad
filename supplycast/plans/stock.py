"""Jobs that watch facilities' stock and plan transfers, over the flagged ledger stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycast.operators import stock as S
from supplycast.plans.ledger import clean_ledger, flagged_ledger
from supplycast.sources.tables import Tables


def stockout_days_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Days out of stock per facility and product so far, with each month's ranking, to choose
    where stock should go first."""
    return S.stockout_days(flagged_ledger(spark, root))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Days that each facility's stock will last at its recent use, to see who runs out next."""
    return S.stock_cover(flagged_ledger(spark, root))


def unexplained_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock that vanishes from or appears in facilities' books, to choose whom to audit."""
    return S.unexplained_stock(flagged_ledger(spark, root))


def redistribute_stock(spark: SparkSession, root: str) -> DataFrame:
    """Transfers of surplus stock to facilities of the same district that lack a month's need."""
    stock = S.stock_and_need(flagged_ledger(spark, root), clean_ledger(spark, root), Tables(spark, root).org_units)
    return S.transfers(stock)
