"""Column expressions shared by the operators. All are Spark built-ins (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as typed in a report cell, after outer white space is removed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Ledger measures, matched as substrings of the element name in this order; a name
# matching none of them is a reported average (amc).
MEASURE_KEYWORDS = [
    ("Opening", "opening"),
    ("Received", "received"),
    ("Dispensed", "dispensed"),
    ("Losses", "adjusted"),
    ("Closing", "closing"),
    ("Days", "days_out"),
    ("Stockout", "stockout"),
]
LEDGER_MEASURES = ["opening", "received", "adjusted", "dispensed", "closing", "days_out",
                   "stockout", "amc"]

# Facility types kept by default; the type is the last word of a facility name.
FACILITY_TYPES = ["MCHP", "CHP", "CHC", "Hospital", "Clinic"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around a cell: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks); a plain trim, no regex."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Text cell to double: a decimal number after trimming, otherwise null."""
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def month_start_from_period(period: Column | str) -> Column:
    """``yyyyMM`` integer to the first day of that month; null when not a real month."""
    p = _col(period)
    return F.when((p % 100).between(1, 12) & (p >= 100),
                  F.make_date((p / 100).cast("int"), (p % 100).cast("int"), F.lit(1)))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of ``year``-``month``; null when the month is not 1 to 12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)))


def element_name(reports: DataFrame, elements: DataFrame) -> DataFrame:
    """Add ``element``: the exported name, or the element register's name when missing.

    The register is a small fixed dimension (one row per data element), so the join is
    broadcast; the fact table is not shuffled.
    """
    names = elements.select(F.col("data_element_id").alias("_eid"),
                            F.col("name").alias("_ename"))
    joined = reports.join(F.broadcast(names), reports["data_element"] == names["_eid"], "left")
    return joined.withColumn("element", F.coalesce(F.col("data_name"), F.col("_ename"))) \
                 .drop("_eid", "_ename")


def product_list(medicines: DataFrame, max_products: int = 10_000) -> list[tuple[int, str]]:
    """(code, name) pairs of the product dimension, bounded metadata for expressions."""
    rows = medicines.select("product_code", "product_name").limit(max_products + 1).collect()
    if len(rows) > max_products:
        raise ValueError(f"product dimension has more than {max_products} rows")
    return sorted({(int(r[0]), r[1]) for r in rows if r[0] is not None and r[1] is not None})


def match_products(df: DataFrame, products: list[tuple[int, str]], name_col: str = "element",
                   out_col: str = "product") -> DataFrame:
    """Keep rows whose name contains a product name literally; tag them with its code.

    Case and spaces count, and a name containing two product names yields two rows.
    The product list is a short literal array, so this is a per-row filter and explode:
    no join and no shuffle.
    """
    if not products:
        return df.withColumn(out_col, F.lit(None).cast("int")).limit(0)
    catalogue = F.array(*[F.struct(F.lit(code).cast("int").alias("code"),
                                   F.lit(name).alias("name")) for code, name in products])
    name = F.col(name_col)
    hits = F.filter(catalogue, lambda p: name.contains(p["name"]))
    return (df.withColumn("_hit", F.explode(hits))
              .withColumn(out_col, F.col("_hit.code"))
              .drop("_hit"))


def classify_measure(name: Column | str) -> Column:
    """Ledger measure of an element name: the first keyword it contains, else ``amc``."""
    n = _col(name)
    expr = F.lit("amc")
    for keyword, measure in reversed(MEASURE_KEYWORDS):
        expr = F.when(n.contains(keyword), F.lit(measure)).otherwise(expr)
    return expr


def last_word(name: Column | str) -> Column:
    """Text after the last single space (the whole text when there is none)."""
    return F.substring_index(_col(name), " ", -1)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere of the given radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2.0 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nan_to_null(c: Column | str) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)
