"""Tests that approximate counts and quantiles are within tolerance of the exact values."""

import numpy as np
import pytest

from ratecast.plans import cohorts, series
from ratecast.plans.cohorts_sql import EXPERIMENT_CTES
from tests.comparison import to_sorted_pandas, collect_sorted_rows, run_sql
from tests.made_up import day, write_tables


@pytest.fixture(params=["sample_tables", "odd_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates, exact):
    assert (abs(estimates - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_approx_daily_rate_is_within_tolerance(spark, source):
    exact = run_sql(f"WITH {EXPERIMENT_CTES} FROM control_rate", source).to_pandas()
    joined = to_sorted_pandas(cohorts.approx_control_daily_rate(spark, source)).merge(
        exact, "outer", ["ts", "experiment_date"]
    )
    assert_close(joined.user_estimate, joined.user_count)
    assert_close(joined.trip_estimate, joined.trip_count)
    assert (joined.trip_per_user_x == joined.trip_estimate / joined.user_estimate).all()


def test_approx_rolling_riders_are_within_tolerance(spark, source):
    exact = run_sql(
        f"""WITH {EXPERIMENT_CTES},
        rides AS (SELECT DISTINCT market_id, trip_date, user_id FROM real_trips WHERE user_id IS NOT NULL)
        SELECT d.market_id, ts, count(DISTINCT user_id) FILTER (trip_date > ts - 7) AS exact_7,
            count(DISTINCT user_id) AS exact_28
        FROM (SELECT DISTINCT market_id, trip_date AS ts FROM rides) d
        JOIN rides r ON r.market_id = d.market_id AND trip_date BETWEEN ts - 27 AND ts GROUP BY ALL""",
        source,
    ).to_pandas()
    joined = to_sorted_pandas(cohorts.approx_rolling_riders(spark, source)).merge(
        exact, "outer"
    )
    assert_close(joined.riders_7, joined.exact_7)
    assert_close(joined.riders_28, joined.exact_28)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source):
    daily_series = run_sql("FROM daily_series", source).to_pandas()
    estimates = to_sorted_pandas(series.approx_input_quantiles(spark, source))
    assert len(estimates) == 28
    for row in estimates.itertuples():
        values = np.sort(
            daily_series[row.input_name][np.isfinite(daily_series[row.input_name])]
        )
        assert (row.n_values, row.null_count) == (
            len(values),
            len(daily_series) - len(values),
        )
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert (
            np.abs(ranks - len(values) * row.level_pct / 100).min()
            <= 0.001 * len(values) + 1
        )


@pytest.mark.parametrize("rows", [[], [(1, day(0), 0.5)]])
def test_empty_or_all_null_column_returns_null_estimate(spark, tmp_path, rows):
    estimates_df = series.approx_input_quantiles(
        spark, write_tables(tmp_path, daily_series=rows), percents=(50,)
    )
    assert collect_sorted_rows(estimates_df.where("input_name = 'fare_index'")) == [
        ("fare_index", 50, 0, len(rows), None)
    ]
