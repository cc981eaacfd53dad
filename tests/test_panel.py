"""The model panel and period checks on small made-up reports."""

import datetime as dt

import pytest

from supplycast.operators import panel as P
from supplycast.operators import reshape as R
from supplycast.operators import timeseries as TS
from supplycast.plans import panel

DAY = dt.date(2021, 3, 1)
CELLS = "hf_pk long, org_unit string, fac_name string, fac_type string, region string, district string, chiefdom string, " \
        "latitude double, longitude double, date date, product int, element string, value double"


def cells(unit, name, kind, district, dispensed, lat):
    """Made-up ledger cells of one reporting unit that balance."""
    values = {"Opening Balance (A)": dispensed, "Quantity Received (B)": 0.0, "Losses / Adjustments (C)": 0.0,
              "Quantity Dispensed (D)": dispensed, "Closing Balance (E)": 0.0, "Days Out of Stock (F)": 0.0}
    return [(7, unit, name, kind, "R", district, "C", lat, 1.0, DAY, 2, f"Drug - {e}", v) for e, v in values.items()]


def test_of_two_units_of_one_facility_the_least_stays(spark):
    rows = cells("b", "Alpha Hospital", "Hospital", "East", 90.0, 9.0) + cells("a", "Zeta CHP", "CHP", "West", 10.0, 5.0)
    masked = P.mask_quantity(P.panel_measures(spark.createDataFrame(rows, CELLS)))
    (row,) = P.drop_and_fill(masked).collect()
    assert (row.fac_name, row.fac_type, row.district, row.latitude, row.quantity) == ("Zeta CHP", "CHP", "West", 5.0, 10.0)
    assert (row.avg_3months, row.avg_6months) == (0.0, 0.0)  # missing averages drop no row


def test_a_facility_is_missing_only_if_no_unit_has_a_usable_quantity(spark):
    stocked_out = [(*r[:-1], 4.0 if "Days" in r[-2] else r[-1]) for r in cells("a", "Zeta CHP", "CHP", "West", 10.0, 5.0)]
    good = cells("b", "Alpha Hospital", "Hospital", "East", 90.0, 9.0)
    one = spark.range(1).selectExpr("1L AS n")
    for rows, nulls in ((stocked_out, 1), (stocked_out + good, 0)):
        masked = P.mask_quantity(P.panel_measures(spark.createDataFrame(rows, CELLS)))
        (row,) = P.missing_rate(masked, one, 2).collect()
        assert (row.expected, row.present, row.null_rows, row.missing_rate) == (2, 1, nulls, 50.0 + 50.0 * nulls)


def test_incomplete_period_uses_utc_days_in_any_session(spark):
    reports = spark.sql("SELECT timestamp'2021-03-26 23:30:00 UTC' AS stored_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in TS.incomplete_period(reports).collect()] == [("MS", dt.date(2021, 3, 1))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_completeness_counts_entries_as_reported(spark):
    """Made-up cells: a word for a number and a conflicting value are entries, an empty cell is none."""
    name = "Drug - Quantity Dispensed (D)"
    rows = [("u", 202101, name, 1, "A CHP", "many"), ("u", 202102, name, 1, "A CHP", "3"), ("u", 202102, name, 1, "A CHP", "4"),
            ("u", 202103, name, 1, "A CHP", None), ("u", 202113, name, 1, "A CHP", "5")]
    reports = spark.createDataFrame([(*r[:2], r[4], "e", *r[2:3], r[5]) for r in rows],
                                    "org_unit string, period int, org_unit_name string, data_element string, data_name string, value string")
    elements = spark.createDataFrame([("e", name)], "data_element_id string, name string")
    cells = R.ingest_cells(reports, elements, [(1, "Drug"), (2, "Other")])
    crosswalk = spark.createDataFrame([("u", "Y", 7)], "id_dhis2 string, confirmed string, hf_pk long")
    assert sorted(tuple(r) for r in R.series_completeness(cells, crosswalk, [1, 2]).collect()) == [(7, 1, 3, 1), (7, 2, 3, 3)]
    conflict = R.quarantine(cells).filter("reason = 'conflicting_values'").collect()
    assert [(r.lowest, r.highest) for r in conflict] == [(3.0, 4.0)]


def test_report_cells_are_shuffled_once(spark):
    """Made-up reports: the same facility and month in two input partitions."""
    rows = [("u", 202101, "A CHP", "e", "Drug - Quantity Dispensed (D)", v) for v in ("3", "3.0", "4", "x", "9", "3")]
    reports = spark.createDataFrame(rows, "org_unit string, period int, org_unit_name string, data_element string, data_name string, value string")
    elements = spark.createDataFrame([], "data_element_id string, name string")
    cells = R.ingest_cells(reports.repartition(2), elements, [(1, "Drug")])
    (cell,) = cells.collect()
    assert (cell.lowest, cell.value, cell.n_values, cell.filled) == (3.0, 9.0, 4, True)
    plan = cells._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_wide_report_keeps_element_names_and_rows_without_a_listed_one(spark):
    rows = cells("a", "Zeta CHP", "CHP", "West", 10.0, 5.0)
    rows += [(8, *rows[0][1:11], "Drug - Other", 1.0)]
    wide = R.pivot_elements(spark.createDataFrame(rows, CELLS), ["Drug - Quantity Dispensed (D)", "Drug - 3.5 `mg`"])
    assert wide.columns == ["hf_pk", "date", "Drug - Quantity Dispensed (D)", "Drug - 3.5 `mg`"]
    assert sorted(tuple(r) for r in wide.collect()) == [(7, DAY, 10.0, None), (8, DAY, None, None)]


def test_ingest_completes_the_outputs_that_a_failed_run_left_out(spark, small_dir, monkeypatch):
    def fail(*_):
        raise RuntimeError("lost")

    root = small_dir + "/."  # stages of its own
    with monkeypatch.context() as patch:
        patch.setattr(R, "pivot_elements", fail)
        with pytest.raises(RuntimeError):
            panel.ingest_reports(spark, root)
    panel.ingest_reports(spark, root)
    assert panel.unpivot_keyword(spark, root).count() > 0
