"""Tests for seasonal smoothing and the series batching shared by all recursive models."""

import numpy as np
import pytest
from ratecast.plans.forecasts import seasonal_smoothing_forecast
from ratecast.plans.inputs import HISTORY_END
from tests.comparison import to_sorted_pandas, rms, read_reference_series
from tests.made_up import WEEKLY_PATTERN, day, series_rows, weekly_values, write_tables


def test_holdout_forecast_beats_naive_baseline_with_calibrated_intervals(
    spark, sample_tables
):
    last_values = (
        read_reference_series(sample_tables)
        .query("ts <= @end", local_dict={"end": HISTORY_END})
        .groupby("item_id")
        .y.last()
    )
    forecast = to_sorted_pandas(seasonal_smoothing_forecast(spark, sample_tables))
    assert len(forecast) == 10 * len(last_values)
    scored = forecast.dropna().query("status == 'fitted'")
    assert len(scored) >= 400
    assert rms(scored["mean"] - scored.actual) <= 0.8 * rms(
        scored.item_id.map(last_values) - scored.actual
    )
    assert 0.65 <= scored.actual.between(scored.q10, scored.q90).mean() <= 0.99


def test_aligns_weekdays_across_gaps_avoids_leakage_and_falls_back_for_short_or_constant_series(
    spark, tmp_path
):
    weekly_rows = series_rows(
        1, weekly_values(np.random.default_rng(1), 70, noise=0.05)
    )
    rows = (
        weekly_rows[:30]
        + weekly_rows[33:64]
        + weekly_rows[66:]
        + series_rows(1, [1000] * 7, start=70)
    )
    rows += (
        series_rows(2, range(27))
        + series_rows(3, [0.1] * 50)
        + series_rows(4, [7])
        + series_rows(5, [1], start=70)
    )
    source = write_tables(tmp_path, daily_series=rows)
    forecast = to_sorted_pandas(
        seasonal_smoothing_forecast(spark, source, horizon=7, history_end=day(69))
    )
    assert list(forecast.query("status == 'fitted'")["mean"]) == pytest.approx(
        50 + WEEKLY_PATTERN, abs=0.2
    )
    fallbacks = (
        forecast.query("status == 'fallback'").groupby("item_id")["mean"].agg(set)
    )
    assert fallbacks.to_dict() == {2: {26}, 3: {0.1}, 4: {7}}
    assert forecast["mean"].between(forecast.q10, forecast.q90).all()


def test_empty_table_returns_empty_forecast(spark, tmp_path):
    assert seasonal_smoothing_forecast(
        spark, write_tables(tmp_path, daily_series=[])
    ).isEmpty()
