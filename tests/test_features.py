"""Small goldens for the series features, including odd rows (nulls, gaps, one-row series)."""

import datetime as dt

import pytest

from supplycast.operators import features as FE
from supplycast.operators import quality as Q
from supplycast.operators import timeseries as TS

D = dt.date


def series(spark, values, org="A", product=0, start_month=1):
    rows = [(org, product, D(2020, start_month + i, 1), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "org_unit string, product int, date date, value double")


def col(df, name):
    return [r[name] for r in df.orderBy("org_unit", "product", "date").collect()]


def approx(values, digits=6):
    return [None if v is None else round(v, digits) for v in values]


def test_expanding_mean_and_std(spark):
    s = series(spark, [10, 20, 60, 40, 5])
    assert approx(col(FE.expanding_stat(s, stat="mean"), "value")) == [10, 15, 30, 32.5, 27]
    assert approx(col(FE.expanding_stat(s, stat="std"), "value")) == [
        None, 7.071068, 26.457513, 22.173558, 22.803509]
    assert col(FE.expanding_stat(s, stat="count"), "value") == [1, 2, 3, 4, 5]


def test_unknown_statistic_is_rejected(spark):
    with pytest.raises(ValueError):
        FE.expanding_stat(series(spark, [1.0]), stat="median")


def test_rolling_mean_and_std(spark):
    s = series(spark, [10, 20, 60, 40, 5])
    assert approx(col(FE.rolling_stat(s, k=3, stat="mean"), "value")) == [10, 15, 30, 40, 35]
    assert approx(col(FE.rolling_stat(s, k=3, stat="std"), "value")) == [
        0, 7.071068, 26.457513, 20, 27.838822]


def test_lags_filled_with_running_mean(spark):
    s = series(spark, [10, 20, 60, 40, 5])
    out = FE.lag_features(s, k=2)
    assert col(out, "lag_2") == [10, 15, 10, 20, 60]
    assert col(out, "lag_1") == [10, 10, 20, 60, 40]
    assert col(FE.lag_features(s, k=1, fill=None), "lag_1") == [None, 10, 20, 60, 40]
    assert col(FE.lag_features(s, k=1, fill=-1), "lag_1") == [-1, 10, 20, 60, 40]


def test_slopes(spark):
    s = series(spark, [10, 20, 60, 40, 5])
    out = FE.lagged_slope(s, k=3)
    assert approx(col(out, "slope")) == [0, 0, 0, 10, -5]
    assert approx(col(out, "lagged_slope")) == [0, 0, 0, 16.666667, 10]


def test_lead_label_by_rows_and_by_calendar(spark):
    s = series(spark, [10, 20, 60, 40, 5])
    assert col(FE.lead_label(s, 1), "target") == [20, 60, 40, 5, None]
    gap = spark.createDataFrame(
        [("A", 0, D(2020, 1, 1), 1.0), ("A", 0, D(2020, 2, 1), 2.0), ("A", 0, D(2020, 4, 1), 4.0),
         ("A", 0, D(2020, 5, 1), None), ("B", 0, D(2020, 1, 1), 9.0)],
        "org_unit string, product int, date date, value double")
    cal = FE.lead_label(gap, 1, align="calendar")
    assert col(cal, "target") == [2.0, None, None, None, None]
    cal2 = FE.lead_label(gap, 2, align="calendar")
    assert col(cal2, "target") == [None, 4.0, None, None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(D(2021, 1, 1),)], "date date")
    r = FE.calendar_parts(df).first()
    assert (r.year, r.month, r.dayofweek, r.weekofyear) == (2021, 1, 4, 53)


def test_impute_linear_example(spark):
    s = series(spark, [None, 1, None, None, 4, None])
    out = Q.impute_linear(s, "2030-01-01", min_sample=1)
    assert col(out, "value") == [None, 1, 2, 3, 4, 4]
    assert col(out, "filled") == [False, False, True, True, False, True]


def test_impute_median_respects_gate_and_cutoff(spark):
    s = series(spark, [None, 1, 3, None, 10, None])
    out = Q.impute_median(s, "2020-06-01", min_sample=1)
    assert col(out, "value") == [3, 1, 3, 3, 10, None]
    gated = Q.impute_median(s, "2020-06-01", min_sample=3)
    assert col(gated, "value") == [None, 1, 3, None, 10, None]


def test_fill_gaps_to_own_end_and_table_end(spark):
    df = spark.createDataFrame(
        [("A", 0, D(2020, 1, 1), 1.0), ("A", 0, D(2020, 3, 1), 3.0), ("B", 0, D(2020, 4, 1), None)],
        "org_unit string, product int, date date, value double")
    out = TS.fill_gaps(df)
    assert [(r.org_unit, r.date.month, r.value) for r in out.orderBy("org_unit", "date").collect()] == [
        ("A", 1, 1.0), ("A", 2, None), ("A", 3, 3.0), ("B", 4, None)]
    assert TS.fill_gaps(df, to_end=True).count() == 5


def test_split_periods_example(spark):
    df = spark.createDataFrame([(D(2020, m, 1),) for m in range(1, 13)], "date date")
    out = TS.split_periods(df, D(2020, 12, 1), "1M", 2, 2)
    got = [r.split for r in out.orderBy("date").collect()]
    assert got == ["train"] * 8 + ["val"] * 2 + ["test"] * 2


def test_resample_week_label_is_closing_sunday(spark):
    df = spark.createDataFrame([("A", 0, D(2021, 1, 4), 1.0), ("A", 0, D(2021, 1, 10), None),
                                ("A", 0, D(2021, 1, 11), 2.0)],
                               "org_unit string, product int, date date, value double")
    out = TS.resample(df, frequency="W").orderBy("period").collect()
    assert [(r.period, r.value) for r in out] == [(D(2021, 1, 10), 1.0), (D(2021, 1, 17), 2.0)]
    counts = TS.resample(df, frequency="W", stat="count").orderBy("period").collect()
    assert [r.value for r in counts] == [1.0, 1.0]


def test_oversample_copies_rows_at_or_above_threshold(spark):
    s = series(spark, [1, 2, 3, 4, None])
    out = FE.oversample(s, "value", p=0.5, copies=2)
    assert sorted((r.value, r.copy) for r in out.collect() if r.value is not None and r.value >= 2.5) == [
        (3, 0), (3, 1), (3, 2), (4, 0), (4, 1), (4, 2)]
    assert out.count() == 5 + 4


def test_encode_ordinal_round_trip(spark):
    df = spark.createDataFrame([("b", "x"), ("B", None), ("a", "x"), (None, "y")], "c1 string, c2 string")
    codes = FE.encode_ordinal(df, ["c1", "c2"])
    got = {(r.column, r.label): r.code for r in codes.collect()}
    assert got == {("c1", "B"): 0, ("c1", "a"): 1, ("c1", "b"): 2, ("c1", None): -1,
                   ("c2", "x"): 0, ("c2", "y"): 1, ("c2", None): -1}
    back = FE.decode_codes(FE.apply_codes(df, codes, ["c1", "c2"]), codes, ["c1", "c2"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
