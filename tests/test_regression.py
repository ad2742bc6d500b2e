"""Tests for per-item least squares regression and the feature importance derived from it."""

import numpy as np
import pytest

from ratecast.operators.least_squares import fit_by_item
from tests.comparison import collect_sorted_rows
from tests.made_up import make_series_df, series_rows, write_tables


def test_fit_zeroes_constant_feature_coefficients_and_skips_items_with_collinear_features(
    spark,
):
    a, b, c = np.random.default_rng(1).normal(size=(3, 30))
    rows = (
        series_rows(1, 5 + 2 * a - 3 * b + c, a, b, 1e6 + 1e4 * c)
        + series_rows(2, 2 * a - 3 * c, a, [0.1] * 30, c)
        + series_rows(3, a, a, b, a - 2 * b)
    )
    coefficients = collect_sorted_rows(
        fit_by_item(make_series_df(spark, rows), ["x0", "x1", "x2"])
    )
    assert coefficients == [
        pytest.approx((1, 2, -3, 1e-4)),
        pytest.approx((2, 2, 0, -3)),
    ]
