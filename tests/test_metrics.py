"""Error measures on the worked example: actuals 10, 20, 0, 40 and predictions 12, 15, 3, 40."""

import datetime as dt

import pytest

from supplycast.operators import metrics as M


@pytest.fixture()
def scored(spark):
    rows = [(1, 0, dt.date(2021, 1, 1), 12.0, 10.0), (2, 0, dt.date(2021, 1, 1), 15.0, 20.0),
            (3, 0, dt.date(2021, 1, 1), 3.0, 0.0), (4, 0, dt.date(2021, 1, 1), 40.0, 40.0)]
    return spark.createDataFrame(rows, "hf_pk long, product int, date date, p double, y double")


def test_forecast_metrics_example(scored):
    r = M.forecast_metrics(scored).first()
    got = [r.mae, r.median_ae, r.mse, r.rmse, r.r2, r.median_ape, r.mean_ape, r.wmape]
    assert got == pytest.approx([2.5, 2.5, 9.5, 3.082207, 0.956571, 0.2, 0.15, 0.142857], abs=1e-6)
    assert r.n == 4


def test_asymmetric_ape_example(scored):
    assert M.asymmetric_ape(scored).first().asymmetric_ape == pytest.approx(0.2)
    assert M.asymmetric_ape(scored, zero="one").first().asymmetric_ape == pytest.approx(0.525)


def test_wmape_and_zero_handling(scored):
    assert M.wmape(scored).first().wmape == pytest.approx(0.142857, abs=1e-6)
    assert M.ape(scored).count() == 3
    assert sorted(r.ape for r in M.ape(scored, zero="one").collect()) == pytest.approx([0, 0.2, 0.25, 3])


def test_median_ape_refuses_fractional_actuals(spark, scored):
    assert M.median_ape(scored).first().median_ape == pytest.approx(0.2)
    bad = scored.union(spark.createDataFrame([(5, 0, dt.date(2021, 1, 1), 1.0, 2.5)], scored.schema))
    with pytest.raises(ValueError):
        M.median_ape(bad)


def test_over_under_counts_zero_actuals_but_not_in_median(scored):
    got = {r.direction: (r.n_rows, r.median_rel_error) for r in M.over_under(scored).collect()}
    assert got["over"][0] == 2 and got["over"][1] == pytest.approx(0.2)
    assert got["under"][0] == 1 and got["under"][1] == pytest.approx(-0.25)
