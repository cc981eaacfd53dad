"""Exact grouped quantiles, on both the small-group and the large-group path."""

import numpy as np
import pytest

from supplycast.operators.stats import grouped_quantiles


@pytest.mark.parametrize("exact_max_rows", [10_000_000, 50])
def test_grouped_quantiles_match_numpy(spark, exact_max_rows):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in enumerate([1, 2, 7, 400, 3000]):
        vals = rng.integers(0, 40, size=n).astype(float)  # many ties
        rows += [(g, float(v)) for v in vals]
    rows += [(9, None), (9, None)]  # a group of nulls only
    df = spark.createDataFrame(rows, "g int, v double")
    qs = {"q10": 0.1, "med": 0.5, "q95": 0.95}
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", qs, accuracy=200,
                                             exact_max_rows=exact_max_rows).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 9}
    assert got[9].med is None
    for g in range(5):
        vals = np.array([v for k, v in rows if k == g])
        for name, q in qs.items():
            assert getattr(got[g], name) == pytest.approx(np.quantile(vals, q), abs=1e-9)
