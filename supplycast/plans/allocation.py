"""Allocation jobs over stored forecasts, demand spread and a budget upload.

Each job takes the folder holding the tables. ``plan_allocation`` writes the
allocation table and an unmet-demand report as stages on shared storage, so the other
jobs (short facilities, decision weights, budget coverage) read the same plan back
instead of recomputing the draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.operators import allocation as A
from supplycast.operators.common import broadcast_if_small
from supplycast.operators import risk_allocation as R
from supplycast.plans.panel import reported_average
from supplycast.sources.stages import materialize, stage_path, write_table
from supplycast.sources.tables import Tables


def allocation_table(spark: SparkSession, root: str, n_scenarios: int = 500, seed: int = 10,
                     sigma_floor: float = 80.0, redo: bool = False) -> DataFrame:
    """The allocation stage: date, product, hf_pk, target, allocation per forecast row."""
    t = Tables(spark, root)
    tag = f"{root}|S={n_scenarios}|seed={seed}|floor={sigma_floor}"

    def build() -> DataFrame:
        return A.plan_allocation(t.tree_forecasts, t.demand_spread, t.budget(),
                                 n_scenarios=n_scenarios, seed=seed, sigma_floor=sigma_floor)

    table = materialize(spark, "allocation", build, source=tag, redo=redo)
    report = stage_path(spark, "unmet_demand", tag)
    write_table(A.unmet_demand(table), report)
    return table


def plan_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Split each month's budget of each product among facilities (least expected shortfall)."""
    return allocation_table(spark, root).select("date", "product", "hf_pk", "allocation")


def read_budget(spark: SparkSession, root: str) -> DataFrame:
    """The budget upload checked and parsed: one budget per product and month. Exact copies
    count once; a month that is not ``M/d/yy``, two different budgets for one product and
    month, or a negative budget stops the job."""
    return A.validated_budget(Tables(spark, root).budget())


def allocation_inputs(spark: SparkSession, root: str, sigma_floor: float = 80.0) -> DataFrame:
    """One row per forecast row: the demand distribution (mean tree prediction mu, spread
    sigma floored at ``sigma_floor``) and the month's budget of the product (null when the
    budget upload has none, so the row gets no allocation)."""
    t = Tables(spark, root)
    budgets = A.validated_budget(t.budget())
    rows = A.demand_distribution(t.tree_forecasts, t.demand_spread, sigma_floor)
    return rows.join(broadcast_if_small(budgets), A.PROBLEM_KEYS, "left") \
        .select("date", "product", "hf_pk", "target", "mu", "sigma", "budget")


def demand_scenarios(spark: SparkSession, root: str, n_scenarios: int = 500, seed: int = 10,
                     sigma_floor: float = 80.0) -> DataFrame:
    """The demand scenarios behind the plan: one row per funded forecast row and scenario,
    a normal draw around the forecast floored at 0 and keyed by the row's identity."""
    rows = allocation_inputs(spark, root, sigma_floor).filter(F.col("budget").isNotNull())
    drawn = A.demand_scenarios(rows, n_scenarios, seed)
    return drawn.select("date", "product", "hf_pk",
                        F.posexplode("draws").alias("scenario", "demand")) \
        .withColumn("scenario", (F.col("scenario") + 1).cast("int"))


def allocation_report(spark: SparkSession, root: str, product: int | None = None) -> DataFrame:
    """The plan as a readable report: product and facility names beside each allocation,
    sorted by product, month and largest allocation first; optionally one product."""
    t = Tables(spark, root)
    plan = plan_allocation(spark, root)
    if product is not None:
        plan = plan.filter(F.col("product") == product)
    meds = t.medicines.select(F.col("product_code").alias("product"), "product_name")
    fac = t.master_facilities.select("hf_pk", "facility_name", "district").dropDuplicates(["hf_pk"])
    out = (plan.join(broadcast_if_small(meds), "product", "left")
               .join(broadcast_if_small(fac), "hf_pk", "left"))
    return out.select("date", "product", "product_name", "hf_pk", "facility_name", "district",
                      "allocation") \
        .orderBy("product", "date", F.col("allocation").desc_nulls_last(), "hf_pk")


def unmet_demand(spark: SparkSession, root: str) -> DataFrame:
    """Unmet demand of the plan per date and product: sum of max(target - allocation, 0)."""
    return A.unmet_demand(allocation_table(spark, root))


def short_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose actual demand exceeded their allocation at least once."""
    return A.short_facilities(allocation_table(spark, root))


def decision_weights(spark: SparkSession, root: str) -> DataFrame:
    """Training weights favouring facility-months the plan left short."""
    return A.decision_weights(allocation_table(spark, root))


def budget_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month and product: budget against forecast demand, allocation and unmet demand."""
    t = Tables(spark, root)
    return A.budget_coverage(t.tree_forecasts, t.budget(), allocation_table(spark, root))


def stock_needed(spark: SparkSession, root: str, service: float = 0.95, n_scenarios: int = 500, seed: int = 10,
                 sigma_floor: float = 80.0) -> DataFrame:
    """The stock that each product and month needs to meet a share of demand, and what its budget lacks."""
    t = Tables(spark, root)
    rows = A.demand_scenarios(A.demand_distribution(t.tree_forecasts, t.demand_spread, sigma_floor), n_scenarios, seed)
    return A.stock_needed(rows, A.validated_budget(t.budget()), service)


def compare_allocation_rules(spark: SparkSession, root: str) -> DataFrame:
    """The plan beside two simpler rules: shares by forecast, and by the average that facilities reported last."""
    t = Tables(spark, root)
    rows = (A.demand_distribution(t.tree_forecasts, t.demand_spread).select(*A.PROBLEM_KEYS, "hf_pk", "target", "mu")
            .join(broadcast_if_small(A.validated_budget(t.budget())), A.PROBLEM_KEYS))
    reported = reported_average(spark, root).filter("value is not null").select(
        "hf_pk", "product", "date", F.greatest("value", F.lit(0.0)).alias("reported"))
    latest = A.latest_before(rows, reported, ["hf_pk", "product"], "reported").withColumn("reported", F.coalesce("reported", "mu"))
    plan = allocation_table(spark, root).select(*A.PROBLEM_KEYS, "hf_pk", "allocation")
    columns = [*A.PROBLEM_KEYS, "budget", "target", "allocation"]
    rules = {"plan": rows.join(plan, [*A.PROBLEM_KEYS, "hf_pk"]), "forecast": A.share_by(rows, "mu"), "reported": A.share_by(latest, "reported")}
    plan, forecast, last = (df.select(F.lit(rule).alias("rule"), *columns) for rule, df in rules.items())
    return A.rule_outcome(plan.unionByName(forecast).unionByName(last))


def allocate_quadratic(spark: SparkSession, root: str, n_scenarios: int = 500, seed: int = 10) -> DataFrame:
    """Allocation minimising the sum of squared shortfalls over the demand scenarios."""
    t = Tables(spark, root)
    tag = f"{root}|S={n_scenarios}|seed={seed}"
    table = materialize(spark, "allocation_quadratic", lambda: R.allocate_quadratic(
        spark, t.tree_forecasts, t.demand_spread, t.budget(), n_scenarios, seed), source=tag)
    return table.select("date", "product", "hf_pk", "allocation")


def allocate_cvar_facilities(spark: SparkSession, root: str, n_scenarios: int = 500, seed: int = 10) -> DataFrame:
    """Allocation minimising the tail risk (CVaR) of facilities' total shortfall."""
    t = Tables(spark, root)
    tag = f"{root}|S={n_scenarios}|seed={seed}"
    table = materialize(spark, "allocation_cvar_facilities", lambda: R.allocate_cvar_facilities(
        spark, t.tree_forecasts, t.demand_spread, t.budget(), n_scenarios, seed), source=tag)
    return table.select("date", "product", "hf_pk", "allocation", "objective")


def allocate_cvar_scenarios(spark: SparkSession, root: str, n_scenarios: int = 500, seed: int = 10) -> DataFrame:
    """Allocation minimising the tail risk (CVaR) of total shortfall across scenarios.

    The per-problem objective, lower bound and remaining duality gap are written as a
    report next to the allocation.
    """
    t = Tables(spark, root)
    tag = f"{root}|S={n_scenarios}|seed={seed}"
    table = materialize(spark, "allocation_cvar_scenarios", lambda: R.allocate_cvar_scenarios(
        spark, t.tree_forecasts, t.demand_spread, t.budget(), n_scenarios, seed), source=tag)
    report = (table.groupBy("date", "product")
                   .agg(F.first("objective", ignorenulls=True).alias("objective"),
                        F.first("lower_bound", ignorenulls=True).alias("lower_bound"))
                   .withColumn("duality_gap", F.col("objective") - F.col("lower_bound")))
    write_table(report, stage_path(spark, "cvar_scenarios_gap", tag))
    return table.select("date", "product", "hf_pk", "allocation", "objective")
