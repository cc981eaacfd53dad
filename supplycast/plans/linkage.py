"""Facility linkage jobs over the registers and the crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.operators import linkage as K
from supplycast.operators.common import broadcast_if_small
from supplycast.plans.ledger import clean_ledger, flagged_ledger
from supplycast.plans.panel import dedupe_reports
from supplycast.sources.tables import Tables


def resolve_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated report rows with the registers' names of their element and facility.

    Exports that carry only ids get their names here; rows whose element or facility is
    in neither register drop out. Both registers are small dimensions and are broadcast
    once their row count is checked.
    """
    t = Tables(spark, root)
    reports = dedupe_reports(spark, root)
    elements = t.data_elements.select(F.col("data_element_id").alias("data_element"),
                                      F.col("name").alias("element_name"))
    units = t.org_units.select(F.col("org_unit_id").alias("org_unit"), F.col("name").alias("unit_name"))
    return (reports.join(broadcast_if_small(elements), "data_element", "inner")
                   .join(broadcast_if_small(units), "org_unit", "inner")
                   .select(*reports.columns, "element_name", "unit_name"))


def parse_points(spark: SparkSession, root: str) -> DataFrame:
    """Point coordinates of reporting facilities from their geometry text."""
    return K.parse_points(Tables(spark, root).org_units)


def geo_match(spark: SparkSession, root: str, score_threshold: float = 0.99) -> DataFrame:
    """One-to-one positional linkage of reporting facilities to the master list."""
    t = Tables(spark, root)
    return K.geo_match(K.parse_points(t.org_units), t.master_facilities, score_threshold)


def propose_links(spark: SparkSession, root: str) -> DataFrame:
    """A master facility, by name within the district, for each reporting facility without a confirmed link."""
    t = Tables(spark, root)
    return K.propose_links(t.org_units, t.master_facilities, t.facility_crosswalk)


def split_facility_name(spark: SparkSession, root: str) -> DataFrame:
    """Base name and facility type of each reporting facility."""
    return K.split_facility_name(Tables(spark, root).org_units).select("org_unit_id", "fac_name", "fac_type")


def ledger_to_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean ledger with facility attributes, complete rows only."""
    t = Tables(spark, root)
    return K.ledger_to_panel(clean_ledger(spark, root), t.facility_crosswalk, t.master_facilities)


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ambiguous crosswalk links in either direction."""
    return K.crosswalk_conflicts(Tables(spark, root).facility_crosswalk)


def unlinked_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Reporting facilities without a confirmed link, with their report volume."""
    t = Tables(spark, root)
    return K.unlinked_facilities(t.stock_reports, t.facility_crosswalk)


def stockouts_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Facilities out of stock per district, product and month."""
    return K.stockouts_by_district(flagged_ledger(spark, root), Tables(spark, root).facility_crosswalk)


def reporting_facilities_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting facilities per district and month."""
    t = Tables(spark, root)
    return K.reporting_facilities_approx(t.stock_reports, t.org_units)
