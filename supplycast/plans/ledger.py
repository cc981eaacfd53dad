"""The clean-ledger job and the reports built directly on it.

``flagged_ledger`` is written as a named stage (with the three rule flags, before any
filtering) and ``clean_ledger`` as a second stage, both reused on restart unless a
rebuild is asked. Downstream jobs read the stage, so the raw reports are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.functions.columns import product_list
from supplycast.operators import ledger as L
from supplycast.sources.stages import materialize
from supplycast.sources.tables import Tables

LEDGER_COLUMNS = ["org_unit", "product", "date", "opening", "received", "adjusted", "dispensed",
                  "closing", "days_out", "stockout", "amc"]


def flagged_ledger(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Ledger rows with their zero, balance and stockout flags (before filtering)."""
    t = Tables(spark, root)

    def build() -> DataFrame:
        cells = L.report_cells(t.stock_reports, t.data_elements, product_list(t.medicines))
        return L.ledger_flags(L.pivot_ledger(cells))

    return materialize(spark, "flagged_ledger", build, source=root, redo=redo)


def clean_ledger(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Monthly stock ledger per facility, product and month, rows passing all three rules."""
    flagged = flagged_ledger(spark, root, redo)
    return materialize(spark, "clean_ledger",
                       lambda: L.keep_clean_rows(flagged).select(*LEDGER_COLUMNS),
                       source=root, redo=redo)


def ledger_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with its zero, balance and stockout flags (1 = fails the rule)."""
    return flagged_ledger(spark, root).select(*LEDGER_COLUMNS, "zero", "balance", "stockout_flag")


def ledger_flag_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of facility-months failing each ledger rule, per product and month."""
    return L.ledger_flag_rates(flagged_ledger(spark, root))


def dispensed_series(spark: SparkSession, root: str) -> DataFrame:
    """One value per facility, product and month: the clean ledger's dispensed quantity."""
    return clean_ledger(spark, root).groupBy("org_unit", "product", "date") \
        .agg(F.coalesce(F.sum("dispensed"), F.lit(0.0)).alias("value"))
