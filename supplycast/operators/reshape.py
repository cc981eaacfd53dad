"""Ingest of raw report cells: deduplication, linkage, facility types and reshaping.

Reports stay long (one row per cell) through the pipeline; the wide layout (one column
per element) is produced only as an output, by a pivot with an explicit value list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycast.operators.common import broadcast_if_small
from supplycast.functions.columns import (FACILITY_TYPES, classify_measure, element_name, last_word,
                                          match_products, month_start_from_period, parse_number)

INGEST_COLUMNS = ["hf_pk", "org_unit", "fac_name", "fac_type", "region", "district", "chiefdom",
                  "latitude", "longitude", "date", "product", "element", "value"]
ROWS_PER_TASK = 1_000_000  # report rows that a task sorts in memory


def confirmed_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Distinct crosswalk rows whose ``confirmed`` is exactly 'Y' (exact copies count once)."""
    return crosswalk.filter(F.col("confirmed") == "Y").dropDuplicates()


def ingest_cells(reports: DataFrame, elements: DataFrame, products: list[tuple[int, str]]) -> DataFrame:
    """Report cells of the listed products, one row per facility, period and element.

    Rows equal in every column but the export index and the storage time count once;
    equal repeats of a cell collapse. Each cell carries ``n_values``: its number of
    distinct values (a null counts as one), so conflicting cells can be set aside, and
    ``filled``: whether anything was reported, number or not.
    Rows are shuffled once, by facility and period, before anything is aggregated: almost every
    row is a cell of its own, so aggregating them where they are read would only sort and spill
    them. Both levels of the distinct count then run in place, and a facility's month stays
    together in the stage written from the cells, so later sums over it shrink before they are shuffled.
    """
    named = element_name(reports.select("period", "org_unit", "org_unit_name", "data_element",
                                        "data_name", "value"), elements)
    cells = (match_products(named, products)
             .select("org_unit", "period", "element", "product", "org_unit_name", parse_number("value").alias("number"),
                     F.col("value").isNotNull().alias("filled"))
             .repartition(max(reports.count() // ROWS_PER_TASK, reports.sparkSession.sparkContext.defaultParallelism), "org_unit", "period")
             .groupBy("org_unit", "period", "element", "product")
             .agg(F.max("org_unit_name").alias("org_unit_name"),
                  F.max("number").alias("value"),
                  F.min("number").alias("lowest"),
                  F.max("filled").alias("filled"),
                  F.count_distinct("number").alias("_nd"),
                  F.max(F.col("number").isNull().cast("int")).alias("_nn")))
    return (cells.withColumn("n_values", F.col("_nd") + F.col("_nn"))
                 .withColumn("date", month_start_from_period("period"))
                 .drop("_nd", "_nn"))


def quarantine(cells: DataFrame) -> DataFrame:
    """Cells set aside, with their lowest and highest value and a reason: an invalid period
    or two different values."""
    reason = (F.when(F.col("date").isNull(), F.lit("invalid_period"))
               .when(F.col("n_values") > 1, F.lit("conflicting_values")))
    return cells.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
                .select("org_unit", "period", "element", "product", "n_values", "lowest",
                        F.col("value").alias("highest"), "reason")


def set_aside_values(reports: DataFrame, elements: DataFrame, products: list[tuple[int, str]], crosswalk: DataFrame,
                     facility_types: list[str] = FACILITY_TYPES) -> DataFrame:
    """Every text typed for the cells that ingest sets aside, with the reason, so that it can be repaired.

    A cell is a facility, period and element. The reason is "period" where the period is no real
    month, else "conflict" where two different numbers, or a number and another text, were typed.
    Numbers agree however they are written, and so do all texts that are no number.
    """
    linked = confirmed_crosswalk(crosswalk).select(F.col("id_dhis2").alias("org_unit")).distinct()
    cell = ["org_unit", "period", "element"]
    names_product = F.exists(F.array(*[F.lit(name) for _, name in products]), lambda name: F.col("element").contains(name))
    rows = (element_name(reports, elements)
            .filter(names_product & ~F.col("element").contains("Comments") & last_word("org_unit_name").isin(list(facility_types)))
            .join(broadcast_if_small(linked), "org_unit", "left_semi"))
    texts = (rows.groupBy(*cell, "value").agg(F.count("*").alias("n_rows"), F.max("stored_at").alias("last_stored"))
             .withColumn("number", parse_number("value")))
    typed = Window.partitionBy(*cell)
    lowest, highest = F.min("number").over(typed), F.max("number").over(typed)
    conflict = (lowest != highest) | (highest.isNotNull() & (F.count_if(F.col("number").isNull()).over(typed) > 0))
    reason = F.when(month_start_from_period("period").isNull(), "period").when(conflict, "conflict")
    return (texts.withColumn("reason", reason).filter("reason is not null")
            .select(*cell, "value", "reason", "number", "n_rows", "last_stored"))


def join_crosswalk(cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Valid, unambiguous cells with the master key, areas and position of every confirmed
    crosswalk row of their facility; facilities without one drop out (an id with two
    confirmed rows yields both). Comments elements are dropped. The facility type is the
    last word of the reported name."""
    ok = cells.filter(F.col("date").isNotNull() & (F.col("n_values") <= 1)
                      & ~F.col("element").contains("Comments"))
    xw = confirmed_crosswalk(crosswalk).select(
        F.col("id_dhis2").alias("org_unit"), "hf_pk", "region", "district", "chiefdom",
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    linked = ok.join(broadcast_if_small(xw), "org_unit", "inner")
    return linked.withColumns({"fac_name": F.col("org_unit_name"),
                               "fac_type": last_word("org_unit_name")}).select(*INGEST_COLUMNS)


def filter_facility_type(linked: DataFrame, facility_types: list[str] = FACILITY_TYPES) -> DataFrame:
    """Rows of facilities whose type is one of the listed types."""
    return linked.filter(F.col("fac_type").isin(list(facility_types)))


def link_facilities(cells: DataFrame, crosswalk: DataFrame,
                    facility_types: list[str] = FACILITY_TYPES) -> DataFrame:
    """Valid, unambiguous cells linked to master keys, of the listed facility types."""
    return filter_facility_type(join_crosswalk(cells, crosswalk), facility_types)


def series_completeness(cells: DataFrame, crosswalk: DataFrame, product_codes: list[int],
                        facility_types: list[str] = FACILITY_TYPES) -> DataFrame:
    """Per master facility and product: months reported (any product) and months without a
    dispensed entry. Cells count as they were reported: an entry that is no number, or that
    conflicts with another, is an entry."""
    xw = confirmed_crosswalk(crosswalk).select(F.col("id_dhis2").alias("org_unit"), "hf_pk")
    reported = cells.filter(F.col("date").isNotNull() & ~F.col("element").contains("Comments")
                            & last_word("org_unit_name").isin(list(facility_types))) \
                    .join(broadcast_if_small(xw), "org_unit", "inner")
    months = (reported.groupBy("hf_pk").agg(F.count_distinct("date").alias("num_sample"))
                      .withColumn("product", F.explode(F.array(*[F.lit(c) for c in product_codes]))))
    present = (reported.filter(F.col("filled") & (classify_measure("element") == "dispensed"))
                       .groupBy("hf_pk", "product").agg(F.count_distinct("date").alias("_ok")))
    return (months.join(present, ["hf_pk", "product"], "left")
                  .select("hf_pk", "product", "num_sample",
                          (F.col("num_sample") - F.coalesce(F.col("_ok"), F.lit(0))).alias("num_nans")))


def pivot_elements(ingested: DataFrame, element_names: list[str], keys: list[str] = ["hf_pk", "date"]) -> DataFrame:
    """Wide report: one column per element name (values listed explicitly).

    Cells carry their column's number through the shuffle, not the element's long name.
    """
    numbers = list(range(len(element_names)))
    columns = ingested.sparkSession.createDataFrame(list(zip(element_names, numbers)), "element string, _column int")
    wide = (ingested.join(F.broadcast(columns), "element", "left").groupBy(*keys).pivot("_column", numbers).agg(F.avg("value")))
    return wide.select(*keys, *[F.col(str(i)).alias(name) for i, name in zip(numbers, element_names)])


def unpivot_keyword(wide: DataFrame, keyword: str, keys: list[str] = ["hf_pk", "date"]) -> DataFrame:
    """Melt the columns whose name contains ``keyword`` (literal, case-sensitive), nulls kept."""
    cols = [c for c in wide.columns if c not in keys and keyword in c]
    if not cols:
        return wide.select(*keys, F.lit(None).cast("string").alias("element"),
                           F.lit(None).cast("double").alias("value")).limit(0)
    quoted = [F.col(f"`{c}`").alias(c) for c in cols]
    return wide.unpivot(keys, quoted, "element", "value")


def reported_average(ingested: DataFrame, products: list[tuple[int, str]], months: int = 3) -> DataFrame:
    """The reported m-month average per facility, month and product, labelled as the
    product's dispensed element."""
    expected = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for code, name in products:
        expected = F.when(F.col("product") == code,
                          F.lit(f"Average Monthly Consumption for {name}- {months} Months")).otherwise(expected)
        label = F.when(F.col("product") == code, F.lit(f"{name}- Quantity Dispensed (D)")).otherwise(label)
    rows = ingested.filter(F.col("element") == expected)
    return (rows.groupBy("hf_pk", "date", "product").agg(F.avg("value").alias("value"))
                .withColumn("element", label)
                .select("hf_pk", "date", "product", "element", "value"))


# Column families melted together: output column -> text the element name contains.
MEASURE_FAMILIES = {"dispensed": "Quantity Dispensed", "avg_3months": "- 3 Months",
                    "avg_6months": "- 6 Months"}


def unpivot_measures(wide: DataFrame, products: list[tuple[int, str]],
                     families: dict[str, str] = MEASURE_FAMILIES,
                     keys: list[str] = ["hf_pk", "date"]) -> DataFrame:
    """Melt several column families of the wide report at once: one row per wide row and
    product whose name appears in a column of every family, one column per family.

    A family's value is the mean of its non-null columns for that product (a product's
    element may be spelt several ways), null when all are null. Column names are schema
    metadata, so the family and product of each column are resolved on the driver and the
    melt is a single ``inline`` of an array of structs: a projection, no join, no shuffle.
    """
    cols = [c for c in wide.columns if c not in keys]
    structs = []
    for code, name in products:
        parts = {fam: [c for c in cols if name in c and word in c] for fam, word in families.items()}
        if not all(parts.values()):
            continue
        values = []
        for fam, members in parts.items():
            cells = [F.col(f"`{c}`") for c in members]
            total = sum((F.coalesce(x, F.lit(0.0)) for x in cells), F.lit(0.0))
            n = sum((x.isNotNull().cast("int") for x in cells), F.lit(0))
            values.append(F.when(n > 0, total / n).cast("double").alias(fam))
        structs.append(F.struct(F.lit(code).cast("int").alias("product"), *values))
    if not structs:
        empty = [F.lit(None).cast("int").alias("product")] + \
                [F.lit(None).cast("double").alias(f) for f in families]
        return wide.select(*keys, *empty).limit(0)
    return wide.select(*keys, F.inline(F.array(*structs)))
