"""Whole jobs on tables small enough that every expected value was worked out by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import nan, sqrt

import pytest

from ratecast.plans import backtests, cohorts, evaluation, features, forecasts, series
from tests.comparison import collect_sorted_rows
from tests.made_up import CONTROL, day, make_timestamp, series_rows, write_tables


def forecast(model, window, origin, target, mean, width):
    return (
        1,
        model,
        window,
        day(origin),
        day(target),
        mean,
        *[mean - width] * 4,
        mean,
        *[mean + width] * 4,
    )


def days_filter(*numbers):
    return f"datediff(ts, DATE '{day(0)}') IN ({', '.join(map(str, numbers))})"


# Users 1 and 2 are the control arm and 3 to 5 get a coupon. User 5 is not eligible, and user 1 is drawn
# again on day 3. Trip 10 is repeated, 16 comes after the cohort's week, and 17 is a test ride.
EXPERIMENT_INPUTS = {
    "assignments": [
        (user, day(0), CONTROL if user < 3 else "coupon", 1) for user in range(1, 6)
    ]
    + [(1, day(3), CONTROL, 1)],
    "eligible_users": [(user, day(0)) for user in range(1, 5)] + [(1, day(3))],
    "trips": [
        *[
            (10, 1, day(0)),
            (10, 1, day(0)),
            (11, 1, day(3)),
            (12, 3, day(0)),
            (13, 3, day(1)),
            (14, 3, day(1)),
        ],
        *[(15, 4, day(6)), (16, 2, day(7)), (17, 2, day(0)), (None, 2, day(0))],
    ],
    "test_trips": [(17,)],
}

# The series is 2, 4 and 9 on days 0, 1 and 4.
GAP_INPUTS = {
    "daily_series": [
        *series_rows(1, [1, 4, nan]),
        (1, day(0), 3),
        (1, day(4), 9),
        (1, None, 5),
    ]
}

# A line of slope 2, which holidays raise by 7 on day 5 and by 3 on day 10.
HOLIDAY_INPUTS = {
    "daily_series": series_rows(
        1, [2 * n + {5: 7, 10: 3}.get(n, 0) for n in range(16)]
    ),
    "holidays": [
        ("TW", day(5), "a"),
        ("TW", day(5), "b"),
        ("TW", day(10), "a"),
        ("XA", day(3), "a"),
    ],
}

# Whatever the weight, the first error is 10. Only a weight of 0.5 makes the second one 0.
FLUCTUATING_INPUTS = {"daily_series": series_rows(1, [0, 10, 5])}

# Every scored actual is 10. Model a errs by 1, 7 and -1 within a band of 2 each way, and model b by 10.
FORECAST_LOG_INPUTS = {
    "daily_series": [(1, day(0), 6), *series_rows(1, [8, 10, 10, 10], start=7)],
    "forecast_log": [
        *[
            forecast("a", 0, 7, 8, 11, 2),
            forecast("a", 0, 7, 9, 17, 2),
            forecast("a", 1, 8, 9, 9, 2),
        ],
        *[
            forecast("a", 2, 10, 11, 12, 2),
            forecast("b", 0, 7, 8, 20, 0),
            forecast("b", 2, 10, 11, 22, 0),
        ],
        forecast("a", 0, 7, 8, 11, 2),
    ],
}

# A job, its tables, which of its rows to look at, and their leading columns.
EXAMPLES = [
    (
        cohorts.arm_daily_rate,
        EXPERIMENT_INPUTS,
        days_filter(1, 3, 9, 10),
        [
            ("coupon", day(1), 2, 2, 1),
            ("coupon", day(3), 2, 0, 0),
            (CONTROL, day(1), 2, 0, 0),
            (CONTROL, day(3), 2, 1, 0.5),
            (CONTROL, day(9), 1, 0, 0),
        ],
    ),
    (
        cohorts.cohort_sizes_by_arm,
        EXPERIMENT_INPUTS,
        "true",
        [
            (day(0), "coupon", 3, 2, 0, 2 / 3),
            (day(0), CONTROL, 2, 2, 0, 1),
            (day(3), CONTROL, 1, 1, 0, 1),
        ],
    ),
    (
        cohorts.cohort_day_coverage,
        EXPERIMENT_INPUTS,
        days_filter(2, 3, 7, 10),
        [
            (day(2), 1, 2, 2, day(0)),
            (day(3), 2, 3, 2, day(3)),
            (day(7), 1, 1, 1, day(3)),
            (day(10), 0, 0, 0, None),
        ],
    ),
    (
        cohorts.cohort_response_curve,
        EXPERIMENT_INPUTS,
        "day_offset IN (0, 3)",
        [
            (day(0), 0, 2, 1, 0.5, 0.5, 1),
            (day(0), 3, 2, 1, 0.5, 1, 1),
            (day(3), 0, 1, 1, 1, 1, 1),
            (day(3), 3, 1, 0, 0, 1, 1),
        ],
    ),
    (
        cohorts.treatment_lift,
        EXPERIMENT_INPUTS,
        "true",
        [(day(0), "coupon", 2, 2, 2, 1, 1, sqrt(2), 0.5)],
    ),
    (
        cohorts.daily_trip_counts,
        EXPERIMENT_INPUTS,
        f"trip_date <= DATE '{day(1)}'",
        [(day(0), 5, 1, 1, 2, 2), (day(1), 2, 0, 0, 2, 1)],
    ),
    (
        forecasts.market_rate_forecast,
        EXPERIMENT_INPUTS,
        days_filter(182, 185, 186),
        [(1, day(182), 2, 0.25), (1, day(185), 1, 0.5), (1, day(186), 1, 0)],
    ),
    (series.calendar_summary, GAP_INPUTS, "true", [(day(0), day(4), 5, 6, 4, 1)]),
    (
        series.series_coverage_profile,
        GAP_INPUTS,
        "true",
        [(1, 6, day(0), day(4), 5, 4, 1, 1, 3)],
    ),
    (
        series.regularize_daily,
        GAP_INPUTS,
        days_filter(0, 3, 4),
        [
            (1, day(0), 2, 2, False, 0),
            (1, day(3), 4, 0, True, 2),
            (1, day(4), 9, 1, False, 0),
        ],
    ),
    (
        series.resample_week_month,
        {"daily_series": [(1, day(0), 1), (1, day(1), 3), (1, day(14), 8)]},
        "true",
        [
            (1, "month", date(2025, 8, 1), 2, 2, False),
            (1, "month", date(2025, 9, 1), 1, 8, False),
            (1, "week", day(0), 2, 2, False),
            (1, "week", day(7), 0, 2, True),
            (1, "week", day(14), 1, 8, False),
        ],
    ),
    (
        series.series_autocorrelation,
        GAP_INPUTS,
        "lag_days <= 4",
        [(1, 1, 1, 3 / 26), (1, 2, 0, None), (1, 3, 1, -4 / 26), (1, 4, 1, -12 / 26)],
    ),
    (
        series.stationarity_check,
        {"daily_series": series_rows(1, range(10))},
        "true",
        [(1, 10, 1.01, 0, 1)],
    ),
    (
        series.holiday_effects,
        HOLIDAY_INPUTS,
        "true",
        [(1, "a", 2, 15, 5), (1, "b", 1, 10, 7)],
    ),
    (
        series.trend_weekly_decomposition,
        HOLIDAY_INPUTS,
        days_filter(3, 5, 10),
        [
            (1, day(3), 6, 6, 0, 0, 0),
            (1, day(5), 17, 10, 0, 6, 1),
            (1, day(10), 23, 20, 0, 5, -2),
        ],
    ),
    (
        series.training_input_profile,
        GAP_INPUTS,
        "input_name > 't'",
        [
            (1, "trip_per_user", 3, 0, 1, 4, 8 / 3, 3, sqrt(7 / 3)),
            (1, "user_count", 0, 3, *[None] * 5),
        ],
    ),
    (
        features.percent_rank_split,
        GAP_INPUTS,
        "true",
        [
            (1, day(0), 1, 0),
            (1, day(0), 3, 0),
            (1, day(1), 4, 0.5),
            (1, day(2), None, 0.75),
        ],
    ),
    (
        features.calendar_lag_features,
        HOLIDAY_INPUTS
        | {
            "daily_series": [
                (1, day(0), 1, None, None, 100),
                (1, day(8), 8),
                (1, day(10), 5),
            ]
        },
        "true",
        [
            (1, day(8), 8, 1, 1, 1, 0, 7, None, False),
            (1, day(10), 5, 8, 1, 3, sqrt(70 / 6), 6, 100, True),
        ],
    ),
    (
        forecasts.baseline_quantile_forecast,
        GAP_INPUTS,
        "step = 2",
        [
            ("average", 1, day(6), 2, 5, sqrt(52 / 3)),
            ("drift", 1, day(6), 2, 16, sqrt(18)),
            ("naive", 1, day(6), 2, 9, 3, 9 - 3 * 1.2815516),
        ],
    ),
    (
        forecasts.seasonal_naive_forecast,
        {"daily_series": series_rows(1, [1, 2]) + series_rows(1, [2, 5], start=7)},
        "step IN (6, 8)",
        [
            (1, day(14), 6, day(7), 2, sqrt(2)),
            (1, day(16), 8, day(8), 5, 2, 5 - 2 * 1.2815516),
        ],
    ),
    (
        forecasts.stored_model_forecast,
        GAP_INPUTS,
        "step = 1",
        [(1, day(5), 1, 3, 45 / 26, 5 + 150 / 26)],
    ),
    (
        forecasts.covariate_regression_forecast,
        {
            "daily_series": [
                (1, day(n), 1 + 2 * (n % 2) + 3 * (n % 3), n % 2, n % 3)
                for n in range(30)
            ],
            "covariate_plan": [
                (1, day(30), 1, 1, make_timestamp(0)),
                (1, day(30), 0.5, 2, make_timestamp(1)),
            ],
        },
        "step <= 2",
        [(1, day(30), 1, 2, 3, True, 8), (1, day(31), 2, 2, 3, False, None)],
    ),
    (
        forecasts.exp_smoothing_forecast,
        FLUCTUATING_INPUTS,
        "step IN (1, 5)",
        [(1, day(3), 1, 0.5, 100, 5, sqrt(50)), (1, day(7), 5, 0.5, 100, 5, 10)],
    ),
    (
        forecasts.theta_forecast,
        FLUCTUATING_INPUTS,
        "step <= 2",
        [(1, day(3), 1, 0.5, 2.5, 7.1875), (1, day(4), 2, 0.5, 2.5, 8.4375)],
    ),
    (
        backtests.baseline_leaderboard,
        {"daily_series": series_rows(1, range(1, 16))},
        "true",
        [
            ("average", 10, -0.7106495, 3),
            ("drift", 10, 0, 1),
            ("naive", 10, -55 / 85, 2),
        ],
    ),
    (
        evaluation.window_rmse,
        FORECAST_LOG_INPUTS,
        "true",
        [("a", 0, 2, 5, 2, 3), ("a", 1, 1, 1, 2, 3), ("b", 0, 1, 10, 1, 10)],
    ),
    (
        evaluation.best_model_per_item,
        FORECAST_LOG_INPUTS,
        "true",
        [(1, 2, "a", 73 / 270, 3, "b", 1)],
    ),
    (
        evaluation.quantile_calibration,
        FORECAST_LOG_INPUTS,
        "model_name = 'a' AND level_pct IN (10, 90)",
        [("a", 10, 3, 1, 1 / 3, 4.9 / 3), ("a", 90, 3, 3, 1, 1.3 / 3)],
    ),
    (
        evaluation.error_by_horizon,
        FORECAST_LOG_INPUTS,
        "true",
        [
            ("a", 1, 2, 0, 1, 1, 1, 4),
            ("a", 2, 1, 7, 7, 7, 0, 4),
            ("b", 1, 1, 10, 10, 10, 0, 0),
        ],
    ),
    (
        evaluation.scaled_error_metrics,
        FORECAST_LOG_INPUTS,
        "true",
        [
            ("a", 1, 3, 3, 0.3, (2 / 21 + 14 / 27 + 2 / 19) / 3, 1.5),
            ("b", 1, 1, 10, 1, 2 / 3, 5),
        ],
    ),
    (
        evaluation.residual_quantile_bands,
        FORECAST_LOG_INPUTS,
        "true",
        [("a", 1, day(11), 1, 12, 2, 11, 13), ("b", 1, day(11), 1, 22, 1, 12, 12)],
    ),
    (
        evaluation.ensemble_forecast,
        FORECAST_LOG_INPUTS,
        "true",
        [(1, 2, day(11), 2, 14, *[12.4] * 4, 14, *[15.6] * 4)],
    ),
    (
        evaluation.forecast_overlay,
        FORECAST_LOG_INPUTS,
        days_filter(10, 11),
        [
            (1, day(10), "history", None, 10, None, None),
            (1, day(11), "forecast", "a", 12, 10, 14),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """The jobs run side by side, since on such small tables each leaves most cores idle."""

    def run(job, source, shown):
        return collect_sorted_rows(job(spark, source).filter(shown))

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                run,
                job,
                write_tables(tmp_path_factory.mktemp(job.__name__), **tables),
                shown,
            )
            for job, tables, shown, _ in EXAMPLES
        }


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_a_job_gives_the_values_worked_out_by_hand(results, example):
    job, _, _, expected = example
    for row, leading in zip(results[job].result(), expected, strict=True):
        assert row[: len(leading)] == pytest.approx(leading, abs=1e-6)
