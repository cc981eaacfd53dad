"""Allocation of scarce stock among facilities under a budget.

Each (date, product) with a budget is one problem: facility i receives a[i] >= 0 with
sum a <= B. Demand is represented by S scenarios per facility; the shortfall in a
scenario is max(draw - a, 0).

Minimising expected total shortfall is a sum of convex piecewise-linear terms tied only
by the budget, and it needs no solver: a unit given to facility i between its (k-1)-th
and k-th smallest draw lowers the objective by S-k+1 whichever facility gets it, so the
optimum fills rank 1 everywhere, then rank 2, and so on. Per problem only the S rank
totals are needed, which Spark builds with a partial aggregation, so no problem is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycast.functions.columns import nan_to_null
from supplycast.functions.draws import normal_draws
from supplycast.operators.common import broadcast_if_small

PROBLEM_KEYS = ["date", "product"]


def validated_budget(budget: DataFrame) -> DataFrame:
    """One budget per product and month; duplicates with other values or negatives raise.

    Exact copies of a row count once. The check runs inside the plan (``raise_error``),
    so it costs no separate pass and no driver round trip.
    """
    b = budget.select("product", "date", "budget").dropDuplicates()
    per = b.groupBy("product", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("budget").alias("_b"), F.min("budget").alias("_lo"))
    checked = (F.when(F.col("date").isNull(), F.raise_error(F.lit("budget month is not M/d/yy")))
                .when(F.col("_n") > 1, F.raise_error(F.lit("duplicate budget for a product and month")))
                .when(F.col("_lo") < 0, F.raise_error(F.lit("negative budget")))
                .otherwise(F.col("_b")))
    return per.select("product", "date", checked.cast("long").alias("budget"))


def forecast_means(forecasts: DataFrame) -> DataFrame:
    """Each forecast row once, with the mean of its trees' predictions as ``mu``.

    What follows draws hundreds of scenarios a row, so the few bytes of a row are spread over
    all cores, however small the table is.
    """
    total = F.aggregate("tree_demand", F.lit(0.0), lambda acc, x: acc + x)
    keys = ["date", "product", "hf_pk"]
    return (forecasts.withColumn("mu", F.try_divide(total, F.size("tree_demand").cast("double")))
            .repartition(2 * forecasts.sparkSession.sparkContext.defaultParallelism, *keys).dropDuplicates(keys))


def demand_distribution(forecasts: DataFrame, spread: DataFrame, sigma_floor: float = 80.0) -> DataFrame:
    """Per forecast row: mu = mean tree prediction, sigma = spread floored at ``sigma_floor``.

    Copies of a forecast row (same date, product, facility) count once. A missing or
    smaller spread gives the floor. The mean is taken first, so the trees' predictions are
    shuffled only where a caller reads them.
    """
    f = forecast_means(forecasts)
    s = (spread.groupBy("hf_pk", "product")
               .agg(F.max(nan_to_null("standard_d")).alias("standard_d")))
    rows = f.join(broadcast_if_small(s), ["hf_pk", "product"], "left")
    sd = F.col("standard_d")
    return rows.withColumn("sigma", F.when(sd > F.lit(sigma_floor), sd).otherwise(F.lit(sigma_floor))).drop("standard_d")


def demand_scenarios(rows: DataFrame, n_scenarios: int = 500, seed: int = 10,
                     out_col: str = "draws", ordered: bool = False) -> DataFrame:
    """Add S normal demand draws per row, floored at 0, as an array (``ordered``: sorted).

    Draw s is mu + sigma*z with z from Box-Muller on two uniforms taken from
    md5('seed:date:product:hf_pk:s'), so draws depend only on the row's identity and
    not on partitioning, retries or row order.
    """
    prefix = F.concat_ws(":", F.lit(str(seed)), F.date_format("date", "yyyy-MM-dd"),
                         F.col("product").cast("string"), F.col("hf_pk").cast("string"),
                         F.lit(""))
    return rows.withColumn(out_col, normal_draws(prefix, F.col("mu"), F.col("sigma"), n_scenarios, ordered))


def allocate(rows: DataFrame, budgets: DataFrame, draws_col: str = "draws",
             keys: list[str] = PROBLEM_KEYS, out_col: str = "allocation",
             budgets_are_small: bool | None = None, ordered: bool = False) -> DataFrame:
    """Least expected shortfall allocation per problem (every row needs the same S).

    ``budgets`` has ``keys`` and ``budget``; ``ordered`` says that the draws are sorted. Let q[i,1..S] be row i's sorted draws,
    q[i,0] = 0 and T[k] the sum of q[.,k] over the problem. If T[S] <= B each row gets
    q[i,S]; otherwise, with k the first rank where T[k] > B, a row gets
    q[i,k-1] + (B - T[k-1]) / (T[k] - T[k-1]) * (q[i,k] - q[i,k-1]).
    Rows of problems without a budget get null.

    The rank totals are a partial aggregation (S values per problem and task), and the
    per-problem parameters have one row per budget row, so they are broadcast exactly
    when the budget table is small enough to be.
    """
    srt = rows.withColumn("_q", F.col(draws_col) if ordered else F.sort_array(draws_col))
    ranks = (srt.select(*keys, F.posexplode_outer("_q").alias("_k", "_v"))
                .groupBy(*keys, "_k").agg(F.sum("_v").alias("_t")))
    b_side = budgets.select(*keys, "budget")
    if budgets_are_small is None:
        budgets_are_small = b_side.limit(2_000_001).count() <= 2_000_000
    if budgets_are_small:
        b_side = F.broadcast(b_side)
    t, b = F.col("_t"), F.col("budget").cast("double")
    params = (ranks.join(b_side, keys, "inner")
                   .groupBy(*keys)
                   .agg(F.first("budget").cast("double").alias("_b"),
                        F.count(F.lit(1)).alias("_s"),
                        F.count_if(t <= b).alias("_j"),
                        F.max(F.when(t <= b, t)).alias("_tprev"),
                        F.min(F.when(t > b, t)).alias("_tnext")))
    if budgets_are_small:
        params = F.broadcast(params)
    j = F.col("_j")
    q = F.col("_q")
    q_prev = F.when(j == 0, F.lit(0.0)).otherwise(F.element_at(q, F.greatest(j, F.lit(1)).cast("int")))
    q_next = F.element_at(q, F.least(j + 1, F.col("_s")).cast("int"))
    t_prev = F.coalesce(F.col("_tprev"), F.lit(0.0))
    theta = (F.col("_b") - t_prev) / (F.col("_tnext") - t_prev)
    alloc = (F.when(F.col("_b").isNull(), F.lit(None).cast("double"))
              .when(j >= F.col("_s"), F.element_at(q, F.size(q)))
              .otherwise(q_prev + theta * (q_next - q_prev)))
    out = srt.join(params, keys, "left").withColumn(out_col, alloc)
    return out.drop("_q", "_b", "_s", "_j", "_tprev", "_tnext")


def scenario_rows(forecasts: DataFrame, spread: DataFrame, budget: DataFrame,
                  n_scenarios: int = 500, seed: int = 10, sigma_floor: float = 80.0,
                  exclude_dates: list | None = None, ordered: bool = False):
    """Forecast rows split into (funded rows with draws, unfunded rows, budgets, small?)."""
    budgets = validated_budget(budget)
    small = budgets.limit(2_000_001).count() <= 2_000_000
    b_side = F.broadcast(budgets) if small else budgets
    rows = demand_distribution(forecasts, spread, sigma_floor)
    if exclude_dates:
        rows = rows.filter(~F.col("date").isin(list(exclude_dates)))
    rows = rows.join(b_side, PROBLEM_KEYS, "left")
    funded = demand_scenarios(rows.filter(F.col("budget").isNotNull()), n_scenarios, seed, ordered=ordered)
    unfunded = rows.filter(F.col("budget").isNull())
    return funded, unfunded, budgets, small


def plan_allocation(forecasts: DataFrame, spread: DataFrame, budget: DataFrame,
                    n_scenarios: int = 500, seed: int = 10, sigma_floor: float = 80.0,
                    exclude_dates: list | None = None) -> DataFrame:
    """Allocation per forecast row: date, product, hf_pk, target, allocation.

    ``budget`` has product, date (month start) and budget. Rows without a budget keep a
    null allocation; draws are generated only for rows that have one. Two passes read the
    draws (rank totals, then each row's share). Each makes them anew, so hundreds of numbers
    a row need not be kept in memory or on disk.
    """
    funded, unfunded, budgets, small = scenario_rows(
        forecasts, spread, budget, n_scenarios, seed, sigma_floor, exclude_dates, ordered=True)
    allocated = allocate(funded, budgets, budgets_are_small=small, ordered=True)
    unfunded = unfunded.withColumn("allocation", F.lit(None).cast("double"))
    cols = ["date", "product", "hf_pk", "target", "allocation"]
    return allocated.select(*cols).unionByName(unfunded.select(*cols))


def unmet_demand(allocation: DataFrame) -> DataFrame:
    """Per date and product: sum of max(target - allocation, 0) over rows with both."""
    short = F.greatest(F.col("target") - F.col("allocation"), F.lit(0.0))
    both = F.col("target").isNotNull() & F.col("allocation").isNotNull()
    return (allocation.groupBy("date", "product")
                      .agg(F.coalesce(F.sum(F.when(both, short)), F.lit(0.0)).alias("unmet"),
                           F.count_if(F.col("allocation").isNull()).alias("n_unallocated")))


def short_facilities(allocation: DataFrame) -> DataFrame:
    """Facilities whose actual demand exceeded their allocation, with the count of such rows."""
    short = (F.col("target").isNotNull() & F.col("allocation").isNotNull()
             & (F.col("target") > F.col("allocation")))
    return (allocation.filter(short).groupBy("hf_pk")
                      .agg(F.count(F.lit(1)).alias("n_short")))


def decision_weights(allocation: DataFrame, short_weight: float = 1.05,
                     met_weight: float = 0.05, default_weight: float = 1.0) -> DataFrame:
    """Training weight per row: favour rows the plan left short, for decision-aware refits."""
    t, a = F.col("target"), F.col("allocation")
    w = (F.when(t.isNull() | a.isNull(), F.lit(default_weight))
          .when(t > a, F.lit(short_weight))
          .otherwise(F.lit(met_weight)))
    return allocation.select("hf_pk", "product", "date", w.alias("weight"))


def stock_needed(rows: DataFrame, budgets: DataFrame, service: float = 0.95, draws_col: str = "draws",
                 keys: list[str] = PROBLEM_KEYS) -> DataFrame:
    """The least stock of each problem with which the best allocation meets the share ``service``
    of expected demand, and how much its budget lacks of that.

    ``rows`` have demand draws, with or without a budget. Given the rank total T[k], the best
    allocation leaves the sum over j > k of T[j] - T[k] unmet, and each unit more saves S - k, so
    the stock lies on the line between the last rank that leaves too much unmet and the next.
    """
    ranks = (rows.select(*keys, F.posexplode(F.sort_array(draws_col)).alias("_k", "_v"))
                 .groupBy(*keys, (F.col("_k") + 1).alias("_k")).agg(F.sum("_v").alias("_t")))
    problem = Window.partitionBy(*keys)
    order = problem.orderBy("_k")
    total, n = F.sum("_t").over(problem), F.count("*").over(problem)
    above = F.coalesce(F.sum("_t").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    steps = (ranks.withColumns({"_total": total, "_n": n, "_unmet": F.greatest(above - (n - F.col("_k")) * F.col("_t"), F.lit(0.0))})
                  .withColumns({"_before": F.lag("_t", 1, 0.0).over(order), "_left": F.coalesce(F.lag("_unmet").over(order), "_total")}))
    allowed = F.col("_total") * (1 - service)
    here = (F.col("_unmet") <= allowed) & (F.col("_left") > allowed)
    stock = F.col("_before") + (F.col("_left") - allowed) / (F.col("_n") - F.col("_k") + 1)
    found = steps.groupBy(*keys).agg((F.first("_total") / F.first("_n")).alias("expected_demand"),
                                     F.coalesce(F.min(F.when(here, stock)), F.lit(0.0)).alias("needed"))
    return found.join(broadcast_if_small(budgets), keys, "left").select(
        *keys, "expected_demand", "needed", "budget", F.when(F.col("budget").isNotNull(), F.greatest(F.col("needed") - F.col("budget"), F.lit(0.0))).alias("lacking"))


def latest_before(rows: DataFrame, history: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with the latest non-null ``value`` that ``history`` has for their keys before their date.

    Both go into one window per series, in date order, so neither side is compared pair by pair.
    """
    series = Window.partitionBy(*keys).orderBy("date", "_known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.withColumn("_known", F.lit(False)).unionByName(history.select(*keys, "date", value, F.lit(True).alias("_known")), allowMissingColumns=True)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(series)).filter("not _known").drop("_known")


def share_by(rows: DataFrame, weight: str, keys: list[str] = PROBLEM_KEYS) -> DataFrame:
    """``rows`` with the ``allocation`` of their problem's budget in proportion to ``weight``, evenly if all are 0."""
    problem = Window.partitionBy(*keys)
    total = F.sum(weight).over(problem)
    part = F.when(total > 0, F.col(weight) / total).otherwise(1.0 / F.count("*").over(problem))
    return rows.withColumn("allocation", part * F.col("budget"))


def rule_outcome(rows: DataFrame) -> DataFrame:
    """Per ``rule``, date and product: what was allocated, and the actual demand it left unmet."""
    known, lack = F.col("target").isNotNull(), F.col("target") - F.col("allocation")
    zero = F.lit(0.0)
    return rows.groupBy("rule", *PROBLEM_KEYS, "budget").agg(
        F.sum("allocation").alias("allocated"), F.count("target").alias("n_scored"), F.coalesce(F.sum("target"), zero).alias("demand"),
        F.coalesce(F.sum(F.when(known, F.greatest(lack, zero))), zero).alias("unmet"), F.count_if(lack > 1e-6).alias("n_short"))


def budget_coverage(forecasts: DataFrame, budget: DataFrame, allocation: DataFrame) -> DataFrame:
    """Per date and product: budget, facilities, forecast total, allocated, unmet, coverage."""
    f = forecasts.dropDuplicates(["date", "product", "hf_pk"])
    total = F.aggregate("tree_demand", F.lit(0.0), lambda acc, x: acc + x)
    demand = (f.withColumn("_mu", F.try_divide(total, F.size("tree_demand").cast("double")))
               .groupBy("date", "product")
               .agg(F.count(F.lit(1)).alias("n_facilities"),
                    F.sum("_mu").alias("forecast_mean")))
    short = F.greatest(F.col("target") - F.col("allocation"), F.lit(0.0))
    both = F.col("target").isNotNull() & F.col("allocation").isNotNull()
    planned = (allocation.groupBy("date", "product")
                         .agg(F.sum("allocation").alias("allocated"),
                              F.sum(F.when(both, short)).alias("unmet")))
    b = broadcast_if_small(validated_budget(budget))
    out = demand.join(b, ["date", "product"], "left").join(planned, ["date", "product"], "left")
    coverage = F.when(F.col("forecast_mean") != 0,
                      F.try_divide(F.col("budget").cast("double"), F.col("forecast_mean")))
    return out.select("date", "product", "budget", "n_facilities", "forecast_mean",
                      "allocated", "unmet", coverage.alias("coverage"))
