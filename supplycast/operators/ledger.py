"""From raw report cells to the monthly stock ledger.

A report row is one cell: facility, month, data element (a product and a measure) and
the typed value. The ledger has one row per facility, product and month with the
opening balance, receipts, adjustments, dispensed quantity, closing balance, days out
of stock, stockout flag and reported average (amc). Every step is a projection, an
explode over the short product list, or one aggregation keyed by facility, product and
month, which Spark pre-aggregates on the map side: a facility that resubmits the same
cells many times sends only one partial row per key and task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import (LEDGER_MEASURES, classify_measure, element_name,
                                          match_products, month_start, parse_number)

LEDGER_KEYS = ["org_unit", "product", "date"]


def report_cells(reports: DataFrame, elements: DataFrame, products: list[tuple[int, str]]) -> DataFrame:
    """Report cells of the listed products: org_unit, product, date, element, measure, number.

    The element name is the exported name, or the register's name when missing. Cells
    whose month is not a calendar month are left out.
    """
    named = element_name(reports.select("org_unit", "data_element", "data_name", "value",
                                        "year", "month"), elements)
    tagged = match_products(named, products)
    return tagged.select(
        "org_unit", "product", month_start("year", "month").alias("date"), "element",
        classify_measure("element").alias("measure"), parse_number("value").alias("number"),
    ).filter(F.col("date").isNotNull())


def pivot_ledger(cells: DataFrame) -> DataFrame:
    """One row per org_unit, product, date with at least one number; measures averaged."""
    aggs = [F.avg(F.when(F.col("measure") == m, F.col("number"))).alias(m) for m in LEDGER_MEASURES]
    return (cells.groupBy(*LEDGER_KEYS)
                 .agg(F.count("number").alias("_n"), *aggs)
                 .filter(F.col("_n") > 0).drop("_n"))


def ledger_flags(ledger: DataFrame) -> DataFrame:
    """Add the three ledger rules as 0/1 flags.

    zero: opening, received, adjusted, dispensed and closing are all 0.
    balance: 1 unless opening + received - dispensed + adjusted = closing (null fails).
    stockout: days out of stock > 0 or the stockout cell is 1.
    """
    c = F.col
    zero = ((c("opening") == 0) & (c("received") == 0) & (c("adjusted") == 0)
            & (c("dispensed") == 0) & (c("closing") == 0))
    balanced = (c("opening") + c("received") - c("dispensed") + c("adjusted")) == c("closing")
    stockout = (c("days_out") > 0) | (c("stockout") == 1)
    as_flag = lambda cond: F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)
    return ledger.withColumns({
        "zero": as_flag(zero),
        "balance": F.when(F.coalesce(balanced, F.lit(False)), 0).otherwise(1),
        "stockout_flag": as_flag(stockout),
    })


def keep_clean_rows(flagged: DataFrame) -> DataFrame:
    """Rows that pass all three rules, without the flag columns."""
    ok = (F.col("zero") == 0) & (F.col("balance") == 0) & (F.col("stockout_flag") == 0)
    return flagged.filter(ok).drop("zero", "balance", "stockout_flag")


def ledger_flag_rates(flagged: DataFrame) -> DataFrame:
    """Per product and month: rows and the count failing each rule, and the clean share."""
    c = F.col
    clean = (c("zero") == 0) & (c("balance") == 0) & (c("stockout_flag") == 0)
    agg = flagged.groupBy("product", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("zero").cast("long").alias("n_zero"),
        F.sum("balance").cast("long").alias("n_unbalanced"),
        F.sum("stockout_flag").cast("long").alias("n_stockout"),
        F.count_if(clean).alias("n_clean"))
    return agg.withColumn("clean_share", F.col("n_clean") / F.col("n_rows"))
