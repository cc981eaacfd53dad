"""Declared schemas and readers for the input tables.

Schemas are declared rather than inferred: reports arrive as text cells and a guessed
type would change from file to file. Parquet scans keep column pruning and predicate
pushdown because every job selects only the columns it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one row per reported cell: facility, month and data element
    "stock_reports": _schema(
        ("period", _I), ("org_unit", _S), ("org_unit_name", _S), ("data_element", _S),
        ("data_name", _S), ("value", _S), ("year", _I), ("month", _I),
        ("stored_at", T.TimestampType()), ("unnamed_0", _L)),
    "org_units": _schema(
        ("org_unit_id", _S), ("name", _S), ("parent_name", _S), ("feature_type", _S),
        ("coordinates", _S)),
    "master_facilities": _schema(
        ("hf_pk", _L), ("facility_name", _S), ("facility_type", _S), ("region", _S),
        ("district", _S), ("chiefdom", _S), ("lat", _D), ("lon", _D)),
    "facility_crosswalk": _schema(
        ("id_dhis2", _S), ("hf_pk", _L), ("lat", _D), ("lon", _D), ("confirmed", _S),
        ("region", _S), ("district", _S), ("chiefdom", _S)),
    "tree_forecasts": _schema(
        ("hf_pk", _L), ("product", _I), ("date", T.DateType()), ("target", _D),
        ("tree_demand", T.ArrayType(_D))),
    "demand_spread": _schema(("hf_pk", _L), ("product", _I), ("standard_d", _D)),
    "stock_budget": _schema(("product", _I), ("budget", _L), ("date_f", _S)),
    "medicines": _schema(
        ("product_code", _I), ("product_name", _S), ("abbreviation", _S), ("category", _S),
        ("level_of_care", _S)),
    "data_elements": _schema(("data_element_id", _S), ("name", _S)),
}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one table with its declared schema from a Parquet file/folder or a CSV."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw stock reports (Parquet, or CSV with a header) with the declared schema."""
    return read_table(spark, path, "stock_reports", fmt)


def read_budget(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a budget upload: units per product and month, month as ``M/d/yy`` text.

    Returns ``product, date, budget`` with the month parsed to a date. Uploads are
    validated later, in the allocation job, where duplicates and negatives raise.
    """
    raw = read_table(spark, path, "stock_budget", fmt)
    return raw.select(
        F.col("product").cast("int").alias("product"),
        F.to_date(F.trim("date_f"), "M/d/yy").alias("date"),
        F.col("budget").cast("long").alias("budget"))


class Tables:
    """The project tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.path(name), name)
        raise AttributeError(name)

    def budget(self) -> DataFrame:
        return read_budget(self.spark, self.path("stock_budget"))
