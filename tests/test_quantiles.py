"""Distributed exact quantiles against numpy's linear interpolation."""

import numpy as np
import pytest

from mailplan.operators.stats import exact_quantiles


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 3.0, 9.0],
    [5.0],
    [2.0] * 7,
    [float(x) for x in np.random.default_rng(7).integers(0, 50, 2_000)],
    [float(x) for x in np.random.default_rng(8).normal(0, 1, 3_001)],
    [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, 1.0, 1.0000000000000002, 1e-9],
    [x * y for x in (1e-300, 1.0, 1e300) for y in (-3.0, 1.0, 2.0, 2.5, 2.5)],
])
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", [0.5, 0.75, 0.0, 1.0])
    assert got == pytest.approx(list(np.quantile(values, [0.5, 0.75, 0.0, 1.0])), rel=1e-12, abs=1e-12)


def test_empty_and_null_only(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]
