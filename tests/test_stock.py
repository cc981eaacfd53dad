"""Stock watching, transfers, stock needs, links by name and set-aside values on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplycast.operators import allocation as A
from supplycast.operators import linkage as K
from supplycast.operators import metrics as M
from supplycast.operators import reshape as R
from supplycast.operators import stock as S
from supplycast.plans import allocation, stock

JAN, FEB, MAR = (dt.date(2021, m, 1) for m in (1, 2, 3))
LEDGER = "org_unit string, product int, date date, opening double, received double, adjusted double, dispensed double, " \
         "closing double, days_out double, stockout double"


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def test_stockout_days_run_up_and_rank(spark):
    rows = [("a", 1, JAN, *[None] * 5, 5.0, None), ("a", 1, MAR, *[None] * 5, None, 1.0), ("b", 1, JAN, *[None] * 5, 5.0, 0.0),
            ("c", 1, JAN, *[None] * 5, 0.0, None), ("b", 1, MAR, *[None] * 5, 2.0, None)]
    got = {(r.org_unit, r.date): tuple(r)[4:] for r in S.stockout_days(ledger(spark, rows)).collect()}
    assert got == {("a", JAN): (5.0, 1, 1), ("b", JAN): (5.0, 1, 1), ("c", JAN): (0.0, 0, 3), ("a", MAR): (5.0, 2, 2), ("b", MAR): (7.0, 2, 1)}


def test_stock_cover_counts_days_in_stock(spark):
    rows = [("a", 1, JAN, None, None, None, 31.0, 9.0, 0.0, None), ("a", 1, MAR, None, None, None, 10.0, 20.0, 21.0, None),
            ("b", 1, JAN, None, None, None, None, -3.0, None, None)]
    a, b = S.stock_cover(ledger(spark, rows)).orderBy("org_unit").collect()
    assert tuple(a)[2:] == (MAR, 20.0, 41.0, 41.0, 1.0, 20.0)  # February was not reported
    assert tuple(b)[2:] == (JAN, -3.0, 0.0, 0.0, None, None)


def test_unexplained_stock_within_and_between_months(spark):
    rows = [("a", 1, JAN, 10.0, 0.0, 0.0, 4.0, 5.0, None, None), ("a", 1, FEB, 3.0, 0.0, 0.0, 0.0, 4.0, None, None),
            ("b", 1, JAN, 1.0, 0.0, 0.0, 0.0, 1.0, None, None), ("b", 1, MAR, 9.0, None, 0.0, 0.0, 1.0, None, None)]
    a, b = S.unexplained_stock(ledger(spark, rows)).orderBy("org_unit").collect()
    assert tuple(a)[2:] == (2, 2, 1, 3.0, 1.0, FEB)
    assert tuple(b)[2:] == (2, 0, 0, 0.0, 0.0, None)  # a skipped month has no difference


def check_transfers(stock_rows, moved):
    """The laws of a transfer plan for one product and district."""
    surplus = {r.org_unit: r.stock - r.need for r in stock_rows}
    given, got = {}, {}
    for r in moved:
        assert r.quantity > 0
        given[r.from_org_unit] = given.get(r.from_org_unit, 0) + r.quantity
        got[r.to_org_unit] = got.get(r.to_org_unit, 0) + r.quantity
    assert all(q <= surplus[u] + 1e-6 for u, q in given.items()) and all(q <= -surplus[u] + 1e-6 for u, q in got.items())
    most = min(sum(max(x, 0) for x in surplus.values()), sum(max(-x, 0) for x in surplus.values()))
    assert sum(r.quantity for r in moved) == pytest.approx(most, abs=1e-6)
    assert len(moved) < max(len(surplus), 1) and len({(r.from_org_unit, r.to_org_unit) for r in moved}) == len(moved)


@pytest.mark.parametrize("balances", [[5, -5], [5, 7, -3, -3, -30], [0.1, 0.2, -0.3, -4], [3, 0], [-2, -1], [1] * 9 + [-4.5, -4.5], [10, -1, -2, -3]])
def test_transfers_cover_as_much_as_possible(spark, balances):
    rows = [(JAN, "East", 1, f"u{i}", 50.0 + b, 50.0) for i, b in enumerate(balances)]
    frame = spark.createDataFrame(rows, "date date, district string, product int, org_unit string, stock double, need double")
    check_transfers(frame.collect(), S.transfers(frame).collect())


def test_transfers_of_the_ledger_keep_their_laws(spark, small_dir):
    from supplycast.plans.ledger import clean_ledger, flagged_ledger
    from supplycast.sources.tables import Tables
    rows = S.stock_and_need(flagged_ledger(spark, small_dir), clean_ledger(spark, small_dir), Tables(spark, small_dir).org_units).collect()
    moved = stock.redistribute_stock(spark, small_dir).collect()
    for place in {(r.district, r.product) for r in rows}:
        check_transfers([r for r in rows if (r.district, r.product) == place], [r for r in moved if (r.district, r.product) == place])


def test_stock_needed_inverts_the_least_shortfall(spark):
    rows = spark.createDataFrame([(JAN, 0, [30.0, 10.0, 20.0]), (JAN, 1, [0.0, 0.0, 0.0]), (JAN, 2, [4.0, 8.0, 6.0]), (JAN, 2, [1.0, 5.0, 3.0])],
                                 "date date, product int, draws array<double>")
    budgets = spark.createDataFrame([(JAN, 0, 4)], "date date, product int, budget long")
    need = lambda service: {r["product"]: r for r in A.stock_needed(rows, budgets, service).collect()}
    half = need(0.5)
    assert (half[0].expected_demand, half[0].needed, half[0].budget, half[0].lacking) == (20.0, 10.0, 4, 6.0)
    assert (half[1].needed, half[1].lacking) == (0.0, None)
    found = [need(s)[2].needed for s in (0.0, 0.3, 0.6, 0.9, 1.0)]
    assert found == sorted(found) and found[0] == 0 and found[-1] == 13
    # the plan's own allocation of that stock leaves just the allowed shortfall
    plan = A.allocate(rows.filter("product = 2"), spark.createDataFrame([(JAN, 2, found[2])], "date date, product int, budget double"))
    short = sum(max(d - r.allocation, 0) for r in plan.collect() for d in r.draws) / 3
    assert short == pytest.approx(0.4 * 9.0)


def test_rules_share_the_same_budget_and_demand(spark, small_dir):
    rows = allocation.compare_allocation_rules(spark, small_dir).collect()
    by_problem = {}
    for r in rows:
        assert r.allocated <= r.budget * (1 + 1e-9) + 1e-6 and 0 <= r.unmet <= r.demand + 1e-6
        by_problem.setdefault((r.date, r["product"]), {})[r.rule] = (r.n_scored, round(r.demand, 6), r.budget)
    assert rows and all(len(x) == 3 and len(set(x.values())) == 1 for x in by_problem.values())


def test_latest_value_before_a_date_and_even_shares(spark):
    rows = spark.createDataFrame([(1, FEB), (1, MAR), (2, MAR)], "hf_pk long, date date")
    history = spark.createDataFrame([(1, JAN, 3.0), (1, FEB, 5.0), (2, JAN, None), (2, MAR, 9.0)], "hf_pk long, date date, v double")
    got = {(r.hf_pk, r.date): r.v for r in A.latest_before(rows, history, ["hf_pk"], "v").collect()}
    assert got == {(1, FEB): 3.0, (1, MAR): 5.0, (2, MAR): None}
    shares = A.share_by(rows.withColumns({"budget": F.lit(10), "w": F.lit(0.0)}), "w", ["date"])
    assert sorted(r.allocation for r in shares.collect()) == [5.0, 5.0, 10.0]


def test_links_are_proposed_by_name_within_the_district(spark):
    units = spark.createDataFrame([("u1", "Kéma_ CHP", " east"), ("u2", "Kema CHP", "West"), ("u3", "Linked CHP", "East"), ("u4", "Kem CHP", "East")],
                                  "org_unit_id string, name string, parent_name string")
    master = spark.createDataFrame([(5, "KEMA", "CHP", "East"), (4, "Kemo", "CHP", "East"), (3, "kéma", "CHP", "East"), (2, "Kemb", "CHC", "North")],
                                   "hf_pk long, facility_name string, facility_type string, district string")
    links = [("u3", 3, "Y"), ("u3", 3, "Y"), ("u1", 5, "y")]
    crosswalk = spark.createDataFrame(links, "id_dhis2 string, hf_pk long, confirmed string")
    got = {tuple(r) for r in K.propose_links(units, master, crosswalk).collect()}
    assert got == {("u1", 5, 1, 1), ("u2", None, None, 0), ("u4", 4, 1, 2)}  # accents count; the linked facility is taken


def test_conflicting_cells_list_every_text(spark):
    """Made-up cells with deliberately odd numbers."""
    at = dt.datetime(2021, 5, 1)
    cells = [(202101, "12"), (202101, " 12"), (202101, "12.0"), (202102, "12"), (202102, "12"), (202102, "13"), (202103, "nil"), (202103, "-"),
             (202104, "nil"), (202104, "4"), (202113, "7")]
    reports = spark.createDataFrame([("u", p, "A CHP", "e", "Drug - Opening", v, at) for p, v in cells],
                                    "org_unit string, period int, org_unit_name string, data_element string, data_name string, value string, stored_at timestamp")
    elements = spark.createDataFrame([("e", "x")], "data_element_id string, name string")
    crosswalk = spark.createDataFrame([("u", "Y", 7), ("u", "Y", 8)], "id_dhis2 string, confirmed string, hf_pk long")
    got = {(r.period, r.value, r.reason, r.number, r.n_rows) for r in R.set_aside_values(reports, elements, [(1, "Drug ")], crosswalk).collect()}
    assert got == {(202102, "12", "conflict", 12.0, 2), (202102, "13", "conflict", 13.0, 1), (202104, "nil", "conflict", None, 1),
                   (202104, "4", "conflict", 4.0, 1), (202113, "7", "period", 7.0, 1)}


def test_calibration_shares_grow_with_the_percent(spark):
    rows = spark.createDataFrame([(1, float(t), 50.0, 10.0, [0.0, 100.0]) for t in range(30, 71)] + [(1, None, 50.0, 10.0, [1.0])],
                                 "product int, target double, mu double, sigma double, tree_demand array<double>")
    got = M.forecast_calibration(rows, [10, 50, 90]).orderBy("percent").collect()
    assert [r.n for r in got] == [41] * 3
    assert [r.plan_share for r in got] == pytest.approx([8 / 41, 21 / 41, 33 / 41])
    assert [r.tree_share for r in got] == pytest.approx([0.0, 21 / 41, 1.0])
