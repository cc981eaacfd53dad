"""The model panel: one row per master facility, product and month.

Built from ingested cells by one aggregation per facility, product and month; the
ledger masks and the outlier trim are column expressions plus one grouped quantile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import classify_measure
from supplycast.operators.common import broadcast_if_small
from supplycast.operators.stats import grouped_quantiles

PANEL_KEYS = ["hf_pk", "product", "date"]
FACILITY_COLUMNS = ["fac_name", "fac_type", "region", "district", "chiefdom", "latitude", "longitude"]
PANEL_COLUMNS = ["hf_pk"] + FACILITY_COLUMNS + ["product", "date", "quantity", "avg_3months", "avg_6months"]

_LETTER = {"opening": "A", "received": "B", "adjusted": "C", "dispensed": "D", "closing": "E",
           "days_out": "F"}


def panel_measures(ingested: DataFrame) -> DataFrame:
    """Per facility, reporting unit, product and month: A-F, both reported averages and whether D is present.

    A facility can have several reporting units; each keeps its own ledger and facility columns.
    """
    measure = classify_measure("element")
    kind = (F.when(F.col("element").contains("- 3 Months"), F.lit("avg3"))
             .when(F.col("element").contains("- 6 Months"), F.lit("avg6")))
    for m, letter in _LETTER.items():
        kind = kind.when(measure == m, F.lit(letter))
    rows = ingested.withColumn("_kind", kind)
    aggs = [F.avg(F.when(F.col("_kind") == k, F.col("value"))).alias(k)
            for k in ["A", "B", "C", "D", "E", "F", "avg3", "avg6"]]
    present = F.max((F.col("_kind") == "D").cast("int")).alias("has_D")
    facility = [F.max(c).alias(c) for c in FACILITY_COLUMNS]
    return rows.groupBy(*PANEL_KEYS, "org_unit").agg(*aggs, present, *facility)


def false_zero() -> Column:
    """A to F sum to 0 with nulls skipped (offsetting values count too)."""
    return sum((F.coalesce(F.col(x), F.lit(0.0)) for x in "ABCDEF"), F.lit(0.0)) == 0


def unbalanced() -> Column:
    """Neither A + B - E = D nor B + C = D + E; a null test counts as failed."""
    c = F.col
    return ~(F.coalesce((c("A") + c("B") - c("E")) == c("D"), F.lit(False))
             | F.coalesce((c("B") + c("C")) == (c("D") + c("E")), F.lit(False)))


def stocked_out() -> Column:
    """Days out of stock F > 0; a null F keeps the row."""
    return F.coalesce(F.col("F") > 0, F.lit(False))


MASKS = {"false_zeros": false_zero, "unbalanced": unbalanced, "stockouts": stocked_out}


def mask_quantity(measures: DataFrame, masks: tuple[str, ...] = tuple(MASKS)) -> DataFrame:
    """quantity = D, nulled by the chosen masks: false zeros (A-F sum to 0, nulls
    skipped), an unbalanced ledger (neither A+B-E = D nor B+C = D+E; null fails) and
    days out of stock (F > 0). All three by default."""
    bad = F.lit(False)
    for m in masks:
        bad = bad | MASKS[m]()
    return measures.withColumn("quantity", F.when(~bad, F.col("D")))


def drop_and_fill(masked: DataFrame) -> DataFrame:
    """Rows with a quantity, other null numbers as 0, and one row per facility, product and month.

    Where several reporting units of a facility have a quantity, the row of the least unit stays
    as it is: quantities, averages and facility columns all come from that unit.
    """
    rows = masked.filter(F.col("quantity").isNotNull()) \
        .withColumnsRenamed({"avg3": "avg_3months", "avg6": "avg_6months"}) \
        .fillna(0.0, subset=["latitude", "longitude", "avg_3months", "avg_6months"])
    own = F.struct(*FACILITY_COLUMNS, "quantity", "avg_3months", "avg_6months")
    return (rows.groupBy(*PANEL_KEYS).agg(F.min_by(own, "org_unit").alias("unit"))
            .select(*PANEL_KEYS, "unit.*").select(*PANEL_COLUMNS))


def trim_outliers(panel: DataFrame, q: float = 0.95, groups: list[str] = ["product", "fac_type"],
                  value: str = "quantity", approx_accuracy: int | None = None) -> DataFrame:
    """Drop rows strictly above the group's q quantile of non-zero values.

    Exact (linear interpolation) by default; with ``approx_accuracy`` the threshold is
    ``percentile_approx`` at that accuracy, for groups too large for an exact quantile.
    All-zero groups keep every row.
    """
    nonzero = panel.filter(F.col(value) != 0)
    if approx_accuracy:
        thr = nonzero.groupBy(*groups).agg(F.percentile_approx(value, q, approx_accuracy).alias("_thr"))
    else:
        thr = grouped_quantiles(nonzero, groups, value, {"_thr": q})
    joined = panel.join(broadcast_if_small(thr), groups, "left")
    keep = F.col("_thr").isNull() | (F.round(value, 6) <= F.round("_thr", 6))
    return joined.filter(keep).drop("_thr").select(*panel.columns)


def missing_rate(masked: DataFrame, n_facilities: DataFrame, n_products: int) -> DataFrame:
    """Per month from the first to the last: expected, present and null rows and the
    missing percentage 100 * (expected - present + nulls) / expected.

    A row is a facility and product with a dispensed element; it is null if the masks leave
    none of the facility's reporting units a quantity.
    """
    months = masked.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = months.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("date"))
    rows = (masked.filter(F.col("has_D") == 1).groupBy(*PANEL_KEYS).agg(F.count("quantity").alias("_usable"))
                  .groupBy("date").agg(F.count(F.lit(1)).alias("present"),
                                       F.count_if(F.col("_usable") == 0).alias("null_rows")))
    expected = n_facilities.select((F.col("n") * n_products).cast("long").alias("expected"),
                                   F.lit(1).alias("_one"))
    out = grid.join(rows, "date", "left").withColumn("_one", F.lit(1)) \
              .join(F.broadcast(expected), "_one", "inner")
    present = F.coalesce(F.col("present"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("null_rows"), F.lit(0)).cast("long")
    rate = F.when(F.col("expected") > 0, 100.0 * (F.col("expected") - present + nulls) / F.col("expected"))
    return out.select("date", "expected", present.alias("present"), nulls.alias("null_rows"),
                      rate.alias("missing_rate"))
