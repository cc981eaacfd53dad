"""Model jobs: per-tree predictions, planted signals, the search and the ARIMA feature."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplycast.operators import arima


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up panel whose demand rises by 10 per product code, plus noise."""
    rng = np.random.default_rng(3)
    rows = []
    for f in range(30):
        for p in range(4):
            for m in range(1, 13):
                rows.append((f, p, m, float(10 * p + 5 + rng.normal(0, 1))))
    df = spark.createDataFrame(rows, "hf_pk long, product int, month int, target double")
    return df.withColumn("date", F.make_date(F.lit(2021), "month", F.lit(1)))


def test_arima_recovers_a_planted_process():
    rng = np.random.default_rng(5)
    y = np.zeros(400)
    e = rng.normal(size=400)
    for t in range(3, 400):
        y[t] = 0.5 * y[t - 1] - 0.2 * y[t - 2] + 0.1 * y[t - 3] + e[t] + 0.3 * e[t - 1]
    x = 100 + np.cumsum(y)
    phi, theta, _, _ = arima.fit_arima(x)
    assert phi == pytest.approx([0.5, -0.2, 0.1], abs=0.15)
    assert theta[0] == pytest.approx(0.3, abs=0.2)
    assert arima.forecast_arima(x[:5], 3) is None
    assert len(arima.forecast_arima(x, 4)) == 4
