"""Cell text parsing: numbers survive outer white space, anything else becomes null."""

import math

from supplycast.functions.columns import parse_number


def test_numbers_are_parsed_after_trimming_white_space(spark):
    # made-up cell texts, as a report export could hold them
    cells = [(" 12 ",), ("\t7.5\n",), ("\u000b3\f\r",), ("-4e2",), (".5",), ("1,000",), ("12 a",),
             ("",), ("   ",), (None,), ("NaN",), ("Infinity",), ("1d",), ("+3.",)]
    df = spark.createDataFrame(cells, "value string")
    got = [r.n for r in df.select(parse_number("value").alias("n")).collect()]
    expected = [12.0, 7.5, 3.0, -400.0, 0.5, None, None, None, None, None, None, None, None, 3.0]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or (g is not None and e is not None and math.isclose(g, e))


def test_crosswalk_links_confirmed_rows_and_types_come_from_the_last_word(spark):
    import datetime as dt

    from supplycast.operators.reshape import filter_facility_type, join_crosswalk

    day = dt.date(2021, 1, 1)
    # made-up facilities and cells
    cells = spark.createDataFrame(
        [("a", 202101, "X - Quantity Dispensed (D)", 0, "Lumo MCHP", 5.0, 1, day),
         ("b", 202101, "X - Quantity Dispensed (D)", 0, "Kamba Hospital", 6.0, 1, day),
         ("c", 202101, "X - Quantity Dispensed (D)", 0, "Depot", 7.0, 1, day),
         ("d", 202101, "X - Quantity Dispensed (D)", 0, "Ronko CHC", 8.0, 1, day),
         ("a", 202101, "X - Comments", 0, "Lumo MCHP", None, 1, day),
         ("b", 202102, "X - Quantity Dispensed (D)", 0, "Kamba Hospital", 9.0, 2, dt.date(2021, 2, 1))],
        "org_unit string, period int, element string, product int, org_unit_name string, value double, "
        "n_values int, date date")
    crosswalk = spark.createDataFrame(
        [("a", 1, 8.1, -11.2, "Y", "R", "D1", "C1"), ("a", 1, 8.1, -11.2, "Y", "R", "D1", "C1"),
         ("b", 2, 8.2, -11.3, "Y", "R", "D2", "C2"), ("c", 3, 8.3, -11.4, "Y", "R", "D3", "C3"),
         ("d", 4, 8.4, -11.5, "N", "R", "D4", "C4")],
        "id_dhis2 string, hf_pk long, lat double, lon double, confirmed string, region string, "
        "district string, chiefdom string")
    linked = join_crosswalk(cells, crosswalk)
    got = {(r.org_unit, r.fac_type) for r in linked.collect()}
    assert got == {("a", "MCHP"), ("b", "Hospital"), ("c", "Depot")}
    assert linked.count() == 3
    kept = {r.org_unit for r in filter_facility_type(linked).collect()}
    assert kept == {"a", "b"}
