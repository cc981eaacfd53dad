"""Allocation properties: feasibility, optimality against exhaustive search, monotonicity."""

import datetime as dt
import hashlib
import itertools
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from supplycast.operators import allocation as A
from supplycast.plans import allocation as plans

DAY = dt.date(2021, 1, 1)


def shortfall(draws, alloc):
    return sum(max(d - a, 0.0) for row, a in zip(draws, alloc) for d in row)


def brute_force(draws, budget):
    """Least total shortfall: optimal allocations sit on draw values except for one
    facility that takes the remainder, so enumerating those vertices is exact."""
    n = len(draws)
    levels = [sorted({0.0, *[max(0.0, d) for d in row]}) for row in draws]
    best = shortfall(draws, [0.0] * n)
    for free in range(n):
        others = [i for i in range(n) if i != free]
        for combo in itertools.product(*[levels[i] for i in others]):
            used = sum(combo)
            if used > budget:
                continue
            alloc = [0.0] * n
            for i, v in zip(others, combo):
                alloc[i] = v
            alloc[free] = min(budget - used, max(levels[free]))
            best = min(best, shortfall(draws, alloc))
    return best


def run(spark, draws, budget):
    rows = [(DAY, 0, i, [float(max(0.0, d)) for d in row]) for i, row in enumerate(draws)]
    df = spark.createDataFrame(rows, "date date, product int, hf_pk long, draws array<double>")
    budgets = spark.createDataFrame([(DAY, 0, budget)], "date date, product int, budget long")
    out = A.allocate(df, budgets).orderBy("hf_pk").collect()
    return [r.allocation for r in out]


@pytest.mark.parametrize("seed", range(6))
def test_allocation_is_feasible_and_optimal(spark, seed):
    rng = np.random.default_rng(seed)
    n, s = rng.integers(2, 4), 4
    draws = rng.normal(20, 15, size=(n, s)).round(1).tolist()
    total = sum(max(0.0, d) for row in draws for d in row) / s
    budget = int(rng.integers(0, max(2, int(total))))
    alloc = run(spark, draws, budget)
    assert all(a >= -1e-9 for a in alloc)
    assert sum(alloc) <= budget + 1e-6
    assert shortfall(draws, alloc) == pytest.approx(brute_force(draws, budget), abs=1e-6)


def test_more_budget_never_hurts_and_surplus_stays(spark):
    draws = [[10, 20, 30], [-5, 40, 80]]
    results = [shortfall(draws, run(spark, draws, b)) for b in (0, 10, 35, 60, 500)]
    assert results == sorted(results, reverse=True)
    assert run(spark, draws, 500) == [30.0, 80.0]
    assert run(spark, draws, 0) == [0.0, 0.0]


def test_rows_without_budget_get_null(spark):
    fc = spark.createDataFrame(
        [(1, 0, DAY, 5.0, [1.0, 2.0]), (2, 0, dt.date(2021, 2, 1), None, [3.0, 4.0])],
        "hf_pk long, product int, date date, target double, tree_demand array<double>")
    spread = spark.createDataFrame([(1, 0, None), (1, 0, None)], "hf_pk long, product int, standard_d double")
    budget = spark.createDataFrame([(0, DAY, 1000)], "product int, date date, budget long")
    out = {r.hf_pk: r.allocation for r in A.plan_allocation(fc, spread, budget, n_scenarios=50).collect()}
    assert out[2] is None and out[1] is not None and out[1] >= 0


def test_duplicate_or_negative_budgets_are_rejected(spark):
    fc = spark.createDataFrame([(1, 0, DAY, 5.0, [1.0])],
                               "hf_pk long, product int, date date, target double, tree_demand array<double>")
    spread = spark.createDataFrame([], "hf_pk long, product int, standard_d double")
    for rows in ([(0, DAY, 10), (0, DAY, 11)], [(0, DAY, -1)]):
        budget = spark.createDataFrame(rows, "product int, date date, budget long")
        with pytest.raises(Exception):
            A.plan_allocation(fc, spread, budget, n_scenarios=5).collect()
    copies = spark.createDataFrame([(0, DAY, 10), (0, DAY, 10)], "product int, date date, budget long")
    assert A.plan_allocation(fc, spread, copies, n_scenarios=5).count() == 1


def test_allocation_report_is_sorted_and_filters_one_product(spark, mid_dir):
    report = plans.allocation_report(spark, mid_dir).collect()
    order = [(r.product, r.date, -(r.allocation if r.allocation is not None else -1.0)) for r in report]
    assert order == sorted(order)
    one = plans.allocation_report(spark, mid_dir, product=report[0].product).collect()
    assert {r.product for r in one} == {report[0].product}
    assert len(one) == sum(r.product == report[0].product for r in report)


def test_draws_come_from_the_digest_of_their_key_in_one_batch(spark):
    """Keys of one md5 block and of more; a row without a forecast draws 0. No expression runs per draw."""
    rows = spark.createDataFrame([(DAY, 3, 7, 30.0, 80.0), (DAY, 2**31 - 1, 2**62, 500.0, 90.0), (DAY, 1, 2, None, 80.0)],
                                 "date date, product int, hf_pk long, mu double, sigma double")
    drawn = A.demand_scenarios(rows, 120, seed=10**12)
    assert "lambda" not in drawn._jdf.queryExecution().executedPlan().toString()
    for r in drawn.collect():
        for s, value in enumerate(r.draws, 1):
            h = hashlib.md5(f"{10**12}:{DAY}:{r['product']}:{r.hf_pk}:{s}".encode()).hexdigest()
            u1, u2 = ((int(h[i:i + 8], 16) + 0.5) / 2**32 for i in (0, 8))
            z = math.sqrt(-2 * math.log(u1)) * math.cos(2 * math.pi * u2)
            assert value == pytest.approx(0.0 if r.mu is None else max(0.0, r.mu + r.sigma * z), abs=1e-9)
    ordered = A.demand_scenarios(rows, 120, seed=10**12, ordered=True)
    assert [r.draws for r in ordered.collect()] == [sorted(r.draws) for r in drawn.collect()]


def test_scenarios_are_the_draws_the_plan_ranks(spark, mid_dir):
    scen = plans.demand_scenarios(spark, mid_dir, n_scenarios=7)
    per_row = scen.groupBy("date", "product", "hf_pk").agg(
        F.count("*").alias("n"), F.min("scenario").alias("lo"), F.max("scenario").alias("hi"),
        F.min("demand").alias("low"))
    assert per_row.filter((F.col("n") != 7) | (F.col("lo") != 1) | (F.col("hi") != 7)).count() == 0
    assert per_row.filter(F.col("low") < 0).count() == 0
    funded = plans.allocation_inputs(spark, mid_dir).filter(F.col("budget").isNotNull()).count()
    assert per_row.count() == funded
