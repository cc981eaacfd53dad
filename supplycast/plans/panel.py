"""Ingest and panel jobs: raw reports to linked cells, the wide report and the panel.

``ingested_cells`` and ``panel_stage`` are named stages on shared storage, reused on
restart unless a rebuild is asked. Ingest also writes its quarantine (invalid periods,
conflicting cells, with a reason), the per-series completeness counts taken before any
masking, and the wide report with one column per element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.functions.columns import (classify_measure, element_name, match_products, month_start,
                                          month_start_from_period, product_list)
from supplycast.operators import features as FE
from supplycast.operators import panel as P
from supplycast.operators import reshape as R
from supplycast.operators import timeseries as TS
from supplycast.operators.common import broadcast_if_small
from supplycast.sources.stages import materialize, stage_path
from supplycast.sources.tables import Tables

TEXT_COLUMNS = ["fac_name", "fac_type", "region", "district", "chiefdom"]


def report_cells(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Stage of deduplicated report cells of the listed products, one row per facility,
    period and element, with their number of distinct values."""
    t = Tables(spark, root)
    products = product_list(t.medicines)
    return materialize(spark, "report_cells",
                       lambda: R.ingest_cells(t.stock_reports, t.data_elements, products),
                       source=root, redo=redo)


def join_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Valid report cells linked to master facilities through confirmed crosswalk rows,
    every facility type kept."""
    return R.join_crosswalk(report_cells(spark, root), Tables(spark, root).facility_crosswalk)


def ingest_reports(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Deduplicated report cells of the eight products, linked to master facilities."""
    t = Tables(spark, root)
    products = product_list(t.medicines)

    cell_stage = report_cells(spark, root, redo)
    ingested = materialize(spark, "ingested_cells",
                           lambda: R.link_facilities(cell_stage, t.facility_crosswalk),
                           source=root, redo=redo)


    def wide() -> DataFrame:
        names = [r[0] for r in ingested.select("element").distinct().orderBy("element").limit(100_001).collect()]
        if len(names) > 100_000:
            raise ValueError("too many distinct elements for a wide report")
        return R.pivot_elements(ingested, names)

    # each output is a stage of its own, so a run that was cut short completes what is missing
    for name, build in {"ingest_quarantine": lambda: R.quarantine(cell_stage),
                        "series_completeness": lambda: R.series_completeness(cell_stage, t.facility_crosswalk,
                                                                                     [c for c, _ in products]),
                        "wide_report": wide}.items():
        materialize(spark, name, build, source=root, redo=redo)
    return ingested


def quarantined_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report values that ingest sets aside, as they were typed, with the reason."""
    t = Tables(spark, root)
    return R.set_aside_values(t.stock_reports, t.data_elements, product_list(t.medicines), t.facility_crosswalk)


def dedupe_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report rows without the export's stray index columns, exact duplicates once.

    An index column (``unnamed_*``) numbers rows of one export, so two copies of a report
    differ only there; it is dropped before the distinct.
    """
    reports = Tables(spark, root).stock_reports
    return reports.drop(*[c for c in reports.columns if c.lower().startswith("unnamed")]).distinct()


def parse_period(spark: SparkSession, root: str) -> DataFrame:
    """Month start of every distinct report period: from the ``yyyyMM`` period and from
    the separate year and month; null where the period or month is not a real month."""
    periods = Tables(spark, root).stock_reports.select("period", "year", "month").distinct()
    return periods.select("period", "year", "month",
                          month_start_from_period("period").alias("date_from_period"),
                          month_start("year", "month").alias("date_from_parts"))


def _masked_with(spark: SparkSession, root: str, mask: str) -> DataFrame:
    measures = P.panel_measures(ingest_reports(spark, root))
    return P.mask_quantity(measures, (mask,)).select("hf_pk", "org_unit", "product", "date", "A", "B",
                                                      "C", "D", "E", "F", "quantity")


def mask_false_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Ledger measures A-F per facility, reporting unit, product and month with quantity = D, nulled where
    A to F sum to zero (a report of all zeros is treated as not filled in)."""
    return _masked_with(spark, root, "false_zeros")


def mask_unbalanced(spark: SparkSession, root: str) -> DataFrame:
    """Ledger measures with quantity = D, nulled unless A + B - E = D or B + C = D + E."""
    return _masked_with(spark, root, "unbalanced")


def mask_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger measures with quantity = D, nulled in months with days out of stock (F > 0),
    when dispensing understates demand."""
    return _masked_with(spark, root, "stockouts")


def series_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per master facility and product, as reported: months with an entry of any product, and
    how many of them lack a dispensed entry for this product."""
    ingest_reports(spark, root)
    return spark.read.parquet(stage_path(spark, "series_completeness", root))


def drop_and_fill(spark: SparkSession, root: str) -> DataFrame:
    """The panel before the outlier trim (a stage): rows with a usable quantity; missing
    coordinates and averages become 0."""
    return untrimmed_panel(spark, root)


def join_admin_areas(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with region, district and chiefdom taken from the master facility list
    (the list is authoritative over the crosswalk's copy); unknown facilities drop out."""
    master = Tables(spark, root).master_facilities.select("hf_pk", "region", "district", "chiefdom") \
        .dropDuplicates(["hf_pk"])
    panel = prepare_panel(spark, root).select("hf_pk", "product", "date", "quantity")
    return panel.join(broadcast_if_small(master), "hf_pk", "inner")


def element_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every element name in the reports with the product it names and its ledger measure.

    Names come from the export, or from the element register where the export has only
    an id; a name naming no listed product is not in the catalogue.
    """
    t = Tables(spark, root)
    names = element_name(t.stock_reports.select("data_element", "data_name"), t.data_elements) \
        .select("element").filter(F.col("element").isNotNull()).distinct()
    tagged = match_products(names, product_list(t.medicines))
    return tagged.select("element", "product", classify_measure("element").alias("measure"))


def wide_report(spark: SparkSession, root: str) -> DataFrame:
    """The wide report written by ingest: one row per facility and month, one column per element."""
    ingest_reports(spark, root)
    return spark.read.parquet(stage_path(spark, "wide_report", root))


def panel_masked(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every reporting unit with the masked quantity, before dropping and trimming."""
    return P.mask_quantity(P.panel_measures(ingest_reports(spark, root)))


def untrimmed_panel(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """The panel before the trim. The trim reads it several times, so it is written once."""
    return materialize(spark, "panel_untrimmed", lambda: P.drop_and_fill(panel_masked(spark, root)), source=root, redo=redo)


def prepare_panel(spark: SparkSession, root: str, q: float = 0.95, redo: bool = False) -> DataFrame:
    """Monthly consumption panel per master facility and product, outliers trimmed."""
    def build() -> DataFrame:
        return P.trim_outliers(untrimmed_panel(spark, root, redo), q)
    return materialize(spark, f"panel_q{q}", build, source=root, redo=redo)


def trim_outliers_approx(spark: SparkSession, root: str, q: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Panel before trimming, trimmed with an approximate quantile per product and type."""
    return P.trim_outliers(untrimmed_panel(spark, root), q, approx_accuracy=accuracy) \
        .select("hf_pk", "product", "date", "fac_type", "quantity")


def facility_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per master facility: months reported, null or missing dispensed cells and their share."""
    ingested = ingest_reports(spark, root)
    n_products = len(product_list(Tables(spark, root).medicines))
    ok = F.when((F.col("_measure") == "dispensed") & F.col("value").isNotNull(),
                F.struct("date", "product"))
    out = (ingested.withColumn("_measure", classify_measure("element"))
                   .groupBy("hf_pk").agg(F.count_distinct("date").alias("months_reported"),
                                         F.count_distinct(ok).alias("_ok")))
    missing = (F.col("months_reported") * n_products - F.col("_ok")).cast("long")
    return out.select("hf_pk", F.col("months_reported").cast("long").alias("months_reported"),
                      missing.alias("null_dispensed"),
                      (missing / (F.col("months_reported") * n_products)).alias("null_share"))


def missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of expected facility-product reports missing or unusable per month."""
    ingested = ingest_reports(spark, root)
    n_products = len(product_list(Tables(spark, root).medicines))
    n_fac = ingested.agg(F.count_distinct("hf_pk").alias("n"))
    return P.missing_rate(panel_masked(spark, root), n_fac, n_products)


def reported_average(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """The facility-reported m-month average, labelled as the dispensed element."""
    products = product_list(Tables(spark, root).medicines)
    return R.reported_average(ingest_reports(spark, root), products, months)


def product_category(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows tagged with their product's health category."""
    meds = Tables(spark, root).medicines.select(F.col("product_code").alias("product"), "category")
    panel = prepare_panel(spark, root)
    return panel.join(broadcast_if_small(meds), "product", "left") \
        .select("hf_pk", "product", "date", "quantity", "category")


def encode_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Code table of the panel's text columns: 0-based rank of each label."""
    codes = FE.encode_ordinal(prepare_panel(spark, root), TEXT_COLUMNS)
    return codes.filter(F.col("label").isNotNull())


def unpivot_keyword(spark: SparkSession, root: str, keyword: str = "Dispensed") -> DataFrame:
    """Long rows of the wide report's columns whose name contains the keyword."""
    return R.unpivot_keyword(wide_report(spark, root), keyword)


def unpivot_measures(spark: SparkSession, root: str) -> DataFrame:
    """Dispensed quantity and both reported averages per facility, month and product,
    melted from the wide report's element columns in one pass."""
    products = product_list(Tables(spark, root).medicines)
    return R.unpivot_measures(wide_report(spark, root), products)


def decode_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Panel text columns encoded to integer codes and decoded back to their labels."""
    panel = prepare_panel(spark, root).select("hf_pk", "product", "date", *TEXT_COLUMNS)
    codes = FE.encode_ordinal(panel, TEXT_COLUMNS)
    return FE.decode_codes(FE.apply_codes(panel, codes, TEXT_COLUMNS), codes, TEXT_COLUMNS)


def sum_rollup(spark: SparkSession, root: str, keys: list[str] = ["product", "date"]) -> DataFrame:
    """Sums of the panel's quantities by the keys (national totals per product and month)."""
    return TS.sum_rollup(prepare_panel(spark, root), keys, ["quantity", "avg_3months", "avg_6months"])
