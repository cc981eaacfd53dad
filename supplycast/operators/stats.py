"""Exact grouped quantiles that stay distributed for very large groups.

Spark's exact ``percentile``/``median`` keep every distinct value of a group in one
task. For whole-product groups over years of reports that does not scale, so
``grouped_quantiles`` finds the exact order statistics in three cheap passes:

1. per group, the count and an approximate bracket around each wanted rank
   (``percentile_approx``, whose rank error is bounded by n / accuracy);
2. per group, the number of values below each bracket;
3. the distinct values inside the brackets with their counts, ranked by a window that
   only sees those few values.

The answer uses linear interpolation between order statistics (position q*(n-1)),
the convention of ``median``/``percentile`` in Spark and DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 20_000
# Groups with at most this many values use Spark's exact percentile directly.
EXACT_MAX_ROWS = 1_000_000


def grouped_quantiles(df: DataFrame, keys: list[str], value: str,
                      quantiles: dict[str, float], accuracy: int = APPROX_ACCURACY,
                      exact_max_rows: int = EXACT_MAX_ROWS) -> DataFrame:
    """Return ``keys`` + one column per named quantile of non-null ``value`` per group.

    Groups whose values are all null get null quantiles (and still appear once). Groups
    of at most ``exact_max_rows`` values are answered by Spark's exact percentile, whose
    buffer is then bounded; larger groups use the bracketing passes.
    """
    names = list(quantiles)
    base = df.select(*keys, F.col(value).cast("double").alias("_v"))
    counts = base.groupBy(*keys).agg(F.count("_v").alias("_n"))
    sized = base.join(counts, keys, "inner")
    small = (sized.filter(F.col("_n") <= exact_max_rows)
                  .groupBy(*keys)
                  .agg(*[F.percentile("_v", quantiles[n]).alias(n) for n in names]))
    large = _bracketed(sized.filter(F.col("_n") > exact_max_rows).drop("_n"), keys, quantiles,
                       accuracy)
    return counts.select(*keys).join(small.unionByName(large), keys, "left")


def _bracketed(base: DataFrame, keys: list[str], quantiles: dict[str, float],
               accuracy: int) -> DataFrame:
    """Exact quantiles of large groups from approximate brackets (see module doc)."""
    names = list(quantiles)
    margin = 2.0 / accuracy
    probes = []
    for name in names:
        q = quantiles[name]
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = base.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_p"))
    brackets = []
    for i, name in enumerate(names):
        q = quantiles[name]
        lo = F.col("_min") if q - margin <= 0 else F.col("_p")[2 * i]
        hi = F.col("_max") if q + margin >= 1 else F.col("_p")[2 * i + 1]
        pos = F.lit(q) * (F.col("_n") - 1)
        brackets.append(F.struct(F.lit(i).alias("i"), lo.alias("lo"), hi.alias("hi"),
                                 F.floor(pos).cast("long").alias("r1"),
                                 F.ceil(pos).cast("long").alias("r2"),
                                 (pos - F.floor(pos)).alias("frac")))
    stats = stats.select(*keys, "_n", F.array(*brackets).alias("_b"))
    per = stats.select(*keys, "_n", F.explode("_b").alias("b")).select(*keys, "_n", "b.*")
    per = per.filter(F.col("_n") > 0)
    joined = base.join(per, keys, "inner")
    inside = (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
    below_counts = (joined.groupBy(*keys, "i")
                          .agg(F.count_if(F.col("_v") < F.col("lo")).alias("_below")))
    dist = (joined.filter(inside).groupBy(*keys, "i", "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (dist.join(below_counts, keys + ["i"], "inner")
                  .withColumn("_hi_rank", F.col("_below") + F.sum("_c").over(w) - 1)
                  .withColumn("_lo_rank", F.col("_hi_rank") - F.col("_c") + 1))
    pick = ranked.join(per.select(*keys, "i", "r1", "r2", "frac"), keys + ["i"], "inner")
    hit1 = (F.col("r1") >= F.col("_lo_rank")) & (F.col("r1") <= F.col("_hi_rank"))
    hit2 = (F.col("r2") >= F.col("_lo_rank")) & (F.col("r2") <= F.col("_hi_rank"))
    picked = (pick.groupBy(*keys, "i")
                  .agg(F.max(F.when(hit1, F.col("_v"))).alias("_v1"),
                       F.max(F.when(hit2, F.col("_v"))).alias("_v2"),
                       F.first("frac").alias("frac")))
    result = picked.withColumn("_q", F.col("_v1") + F.col("frac") * (F.col("_v2") - F.col("_v1")))
    return result.groupBy(*keys).agg(*[
        F.max(F.when(F.col("i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)])
