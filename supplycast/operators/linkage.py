"""Facility linkage: reporting ids, master keys, names, types and positions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplycast.functions.columns import FACILITY_TYPES, haversine_km, month_start
from supplycast.operators.common import broadcast_if_small
from supplycast.operators.reshape import confirmed_crosswalk

# A JSON number, and a JSON array of exactly two of them.
_NUM = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
POINT_PATTERN = rf"^\s*\[\s*({_NUM})\s*,\s*({_NUM})\s*\]\s*$"
EARTH_RADIUS_KM = 6371.0


def parse_points(org_units: DataFrame) -> DataFrame:
    """Point geometries: org_unit_id, lon, lat from ``[lon, lat]`` text.

    Only rows typed exactly 'POINT'; null or malformed text gives null lon and lat.
    """
    pts = org_units.filter(F.col("feature_type") == "POINT")
    text = F.col("coordinates")
    ok = F.coalesce(text.rlike(POINT_PATTERN), F.lit(False))
    lon = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 1).cast("double"))
    lat = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 2).cast("double"))
    return pts.select("org_unit_id", lon.alias("lon"), lat.alias("lat"))


def _grid(df: DataFrame, lat: str, lon: str, cell_deg: float, reach: bool) -> DataFrame:
    """Assign grid cells; with ``reach`` a row gets every cell its search circle touches."""
    n_lon = int(math.ceil(360.0 / cell_deg))
    ci = F.floor(F.col(lat) / cell_deg).cast("long")
    cj = F.floor((F.col(lon) + 180.0) / cell_deg).cast("long")
    if not reach:
        return df.withColumns({"_ci": ci, "_cj": F.pmod(cj, F.lit(n_lon))})
    # longitude degrees per radius grow with 1/cos(latitude) at the circle's polar edge
    edge = F.least(F.abs(F.col(lat)) + cell_deg, F.lit(89.9))
    span = F.least(F.ceil(1.0 / F.cos(F.radians(edge))).cast("int") + 1, F.lit(n_lon))
    return (df.withColumn("_ci", F.explode(F.sequence(ci - 1, ci + 1)))
              .withColumn("_dj", F.explode(F.sequence(-span, span)))
              .withColumn("_cj", F.pmod(cj + F.col("_dj"), F.lit(n_lon))).drop("_dj"))


def geo_match(points: DataFrame, master: DataFrame, score_threshold: float = 0.99) -> DataFrame:
    """One-to-one linkage of points to master facilities by great-circle distance.

    score = max(0, 1 - d^2 / 2) for d in km; pairs need score > threshold, which bounds
    d by a radius, so both sides are placed on a grid of cells one radius wide and only
    pairs in neighbouring cells are compared (an equi-join, no all-pairs product). Each
    point keeps its best master row (ties to the smaller hf_pk); each master row chosen
    by several points keeps the best point (ties to the smaller org_unit_id).
    """
    radius_km = math.sqrt(max(2.0 * (1.0 - score_threshold), 1e-12))
    cell_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    p = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
              .select("org_unit_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    m = master.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
              .select("hf_pk", F.col("lat").alias("m_lat"), F.col("lon").alias("m_lon"))
    pairs = _grid(p, "p_lat", "p_lon", cell_deg, True).join(
        _grid(m, "m_lat", "m_lon", cell_deg, False), ["_ci", "_cj"], "inner")
    d = haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("m_lat"), F.col("m_lon"), EARTH_RADIUS_KM)
    cand = (pairs.withColumn("distance_km", d)
                 .withColumn("score", F.greatest(F.lit(0.0), 1 - F.col("distance_km") ** 2 / 2))
                 .filter(F.col("score") > score_threshold)
                 .select("org_unit_id", "hf_pk", "distance_km", "score").dropDuplicates(["org_unit_id", "hf_pk"]))
    best_m = Window.partitionBy("org_unit_id").orderBy(F.desc("score"), F.asc("hf_pk"))
    per_point = cand.withColumn("_r", F.row_number().over(best_m)).filter(F.col("_r") == 1).drop("_r")
    best_p = Window.partitionBy("hf_pk").orderBy(F.desc("score"), F.asc("org_unit_id"))
    return per_point.withColumn("_r", F.row_number().over(best_p)).filter(F.col("_r") == 1).drop("_r")


def plain_name(name: Column) -> Column:
    """A name in lower case, with one space for each run of white space and underscores."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s_]+", " "))


def propose_links(units: DataFrame, master: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """For each reporting facility without a confirmed link, the free master facility of its
    district with the nearest name.

    ``edits`` counts the characters to insert, delete or replace; of equally near names the
    smallest ``hf_pk`` is proposed, and ``n_best`` says how many there are. Facilities are
    compared within their district only.
    """
    confirmed = crosswalk.filter(F.col("confirmed") == "Y")
    free = master.join(confirmed.select("hf_pk").distinct(), "hf_pk", "left_anti").select(
        "hf_pk", plain_name(F.col("district")).alias("_place"),
        plain_name(F.concat_ws(" ", "facility_name", "facility_type")).alias("_master"))
    open_units = units.join(confirmed.select(F.col("id_dhis2").alias("org_unit_id")).distinct(), "org_unit_id", "left_anti").select(
        "org_unit_id", plain_name(F.col("parent_name")).alias("_place"), plain_name(F.col("name")).alias("_name"))
    pairs = open_units.join(free, "_place", "left").select("org_unit_id", "hf_pk", F.levenshtein("_name", "_master").alias("edits"))
    by_edits = pairs.groupBy("org_unit_id", "edits").agg(F.min("hf_pk").alias("hf_pk"), F.count("hf_pk").alias("n_best"))
    best = by_edits.groupBy("org_unit_id").agg(F.min_by(F.struct("hf_pk", "edits", "n_best"), F.coalesce("edits", F.lit(0))).alias("_b"))
    return best.select("org_unit_id", "_b.hf_pk", "_b.edits", "_b.n_best")


def split_facility_name(df: DataFrame, name: str = "name", types: list[str] = FACILITY_TYPES) -> DataFrame:
    """fac_name and fac_type: the last single-space word is the type when it is listed."""
    words = F.split(F.col(name), " ", -1)
    last = F.element_at(words, -1)
    is_type = last.isin(list(types))
    base = F.array_join(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), " ")
    return df.withColumns({"fac_name": F.when(is_type, base).otherwise(F.col(name)),
                           "fac_type": F.when(is_type, last)})


def ledger_to_panel(ledger: DataFrame, crosswalk: DataFrame, master: DataFrame) -> DataFrame:
    """Clean ledger rows with crosswalk position and district and the master facility
    type; rows with any null among the ten kept columns are dropped."""
    xw = crosswalk.select(F.col("id_dhis2").alias("org_unit"), "hf_pk", "lat", "lon", "district").dropDuplicates()
    mf = master.select("hf_pk", "facility_type")
    rows = (ledger.select("org_unit", "date", "product", F.col("dispensed").alias("quantity"),
                          F.col("closing").alias("soh"))
                  .join(broadcast_if_small(xw), "org_unit", "left")
                  .join(broadcast_if_small(mf), "hf_pk", "left"))
    cols = ["org_unit", "date", "product", "quantity", "soh", "hf_pk", "facility_type", "lat", "lon", "district"]
    return rows.select(*cols).dropna(how="any")


def crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Ids linked to several master keys and master keys reached by several ids."""
    conf = F.max((F.col("confirmed") == "Y").cast("int")) == 1
    by_id = (crosswalk.groupBy("id_dhis2")
                      .agg(F.count_distinct("hf_pk").alias("n_targets"), F.coalesce(conf, F.lit(False)).alias("any_confirmed"))
                      .filter(F.col("n_targets") >= 2)
                      .select(F.lit("id").alias("kind"), F.col("id_dhis2").alias("value"), "n_targets", "any_confirmed"))
    by_key = (crosswalk.groupBy("hf_pk")
                       .agg(F.count_distinct("id_dhis2").alias("n_targets"), F.coalesce(conf, F.lit(False)).alias("any_confirmed"))
                       .filter(F.col("n_targets") >= 2)
                       .select(F.lit("hf_pk").alias("kind"), F.col("hf_pk").cast("string").alias("value"),
                               "n_targets", "any_confirmed"))
    return by_id.unionByName(by_key)


def unlinked_facilities(reports: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Reporting ids with no confirmed crosswalk row: name, reason, rows and months."""
    valid_period = month_start((F.col("period") / 100).cast("int"), F.col("period") % 100)
    per = reports.groupBy("org_unit").agg(
        F.min("org_unit_name").alias("name"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(valid_period.isNotNull(), F.col("period"))).alias("n_months"))
    xw = crosswalk.groupBy("id_dhis2").agg(
        F.max((F.col("confirmed") == "Y").cast("int")).alias("_conf"))
    out = per.join(broadcast_if_small(xw), per["org_unit"] == xw["id_dhis2"], "left")
    out = out.filter(F.coalesce(F.col("_conf"), F.lit(0)) == 0)
    reason = F.when(F.col("id_dhis2").isNull(), "missing").otherwise("unconfirmed")
    return out.select("org_unit", "name", reason.alias("reason"), "n_rows", "n_months")


def stockouts_by_district(flagged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per district, product and month: reporting facilities, those out of stock and
    the mean days out of stock. A facility with two confirmed rows counts in the mean of both."""
    xw = confirmed_crosswalk(crosswalk).select(F.col("id_dhis2").alias("org_unit"), "district")
    rows = flagged.join(broadcast_if_small(xw), "org_unit", "inner")
    out = F.coalesce((F.col("days_out") > 0) | (F.col("stockout") == 1), F.lit(False))
    return rows.groupBy("district", "product", "date").agg(
        F.count_distinct("org_unit").alias("n_facilities"),
        F.count_distinct(F.when(out, F.col("org_unit"))).alias("n_stockout"),
        F.avg("days_out").alias("mean_days_out"))


def reporting_facilities_approx(reports: DataFrame, org_units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting facilities per district and month (HyperLogLog++)."""
    units = org_units.select(F.col("org_unit_id").alias("org_unit"), F.col("parent_name").alias("district"))
    rows = reports.select("org_unit", month_start("year", "month").alias("date")) \
                  .filter(F.col("date").isNotNull())
    joined = rows.join(broadcast_if_small(units), "org_unit", "inner")
    return joined.groupBy("district", "date").agg(
        F.approx_count_distinct("org_unit", rsd).alias("n_facilities"))
