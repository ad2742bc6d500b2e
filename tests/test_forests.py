"""Tests that random forests outperform naive baselines on holdout data without data leakage."""

import logging

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from ratecast.plans import features, forests
from ratecast.plans.features_sql import FEATURE_CTES
from ratecast.plans.inputs import HISTORY_END
from tests.comparison import (
    assert_same_rows,
    to_sorted_pandas,
    rms,
    collect_sorted_rows,
    run_sql,
    read_reference_series,
)
from tests.made_up import day, series_rows, weekly_values, write_tables


def write_series_with_tail(base_dir, tail_values):
    """Write five 100-day series, using ``tail_values`` for the last ten days."""
    rng = np.random.default_rng(1)
    rows = [
        row
        for item_id in range(5)
        for row in series_rows(
            item_id, [*weekly_values(rng, 90) + 10 * item_id, *tail_values]
        )
    ]
    return write_tables(base_dir, daily_series=rows)


def test_one_step_forest_outperforms_lag_and_rolling_mean_baselines(
    spark, sample_tables, caplog
):
    with caplog.at_level(logging.INFO, "ratecast"):
        predictions_df = forests.forest_train_evaluate(spark, sample_tables)
    holdout_sql = "SELECT item_id, ts, trip_per_user AS actual, lag_1, rolling_mean_7 FROM flagged WHERE NOT is_train"
    assert_same_rows(
        predictions_df.drop("prediction"),
        run_sql(f"WITH {FEATURE_CTES} {holdout_sql}", sample_tables),
    )
    scored = to_sorted_pandas(predictions_df)
    rmse = rms(scored.prediction - scored.actual)
    assert rmse < min(
        rms(scored.lag_1 - scored.actual), rms(scored.rolling_mean_7 - scored.actual)
    )
    assert caplog.records[-1].args[1] == pytest.approx(rmse)
    labels = run_sql(f"WITH {FEATURE_CTES} FROM flagged WHERE is_train", sample_tables)[
        "trip_per_user"
    ].to_numpy()
    assert scored.prediction.between(labels.min(), labels.max()).all()


def test_holdout_values_do_not_affect_stored_forest(spark, tmp_path):
    source = write_series_with_tail(tmp_path / "a", range(50, 60))
    altered_source = write_series_with_tail(tmp_path / "b", [1000] * 10)
    expected_df = forests.forest_train_evaluate(spark, source).select(
        "item_id", "ts", "prediction"
    )
    forests.forest_train_evaluate(spark, altered_source, output_dir=str(tmp_path))
    features_df = features.lag_feature_view(spark, source).join(
        expected_df, ["item_id", "ts"], "left_semi"
    )
    predictions_df = forests.load_forest(spark, str(tmp_path), "forest_model").predict(
        features_df
    )
    assert_same_rows(predictions_df.select(expected_df.columns), expected_df)


def test_training_raises_without_feature_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="no feature rows"):
        forests.forest_train_evaluate(
            spark, write_tables(tmp_path, daily_series=series_rows(1, range(7)))
        )


def test_multi_step_forest_outperforms_naive_baseline(spark, sample_tables):
    last_values = (
        read_reference_series(sample_tables)
        .query("ts <= @end", local_dict={"end": HISTORY_END})
        .groupby("item_id")
        .y.last()
    )
    forecast = to_sorted_pandas(
        forests.forest_multi_step_forecast(spark, sample_tables)
    )
    assert len(forecast) == 10 * len(last_values)
    assert np.isfinite(forecast["mean"]).all()
    scored = forecast.dropna().query("status == 'fitted'")
    assert len(scored) >= 400
    assert rms(scored["mean"] - scored.actual) <= 0.95 * rms(
        scored.item_id.map(last_values) - scored.actual
    )


def test_values_after_history_end_affect_only_actuals(spark, tmp_path):
    original_df, altered_df = (
        forests.forest_multi_step_forecast(
            spark,
            write_series_with_tail(tmp_path / str(value), [value] * 10),
            history_end=day(89),
        )
        for value in (1, 1000)
    )
    assert_same_rows(original_df.drop("actual"), altered_df.drop("actual"))
    assert collect_sorted_rows(altered_df.select("actual").distinct()) == [(1000,)]


def test_forecasts_short_and_constant_series_without_training(spark, tmp_path):
    source = write_tables(
        tmp_path, daily_series=series_rows(1, range(6)) + series_rows(2, [4] * 7)
    )
    forecast_df = forests.forest_multi_step_forecast(spark, source, horizon=1)
    assert collect_sorted_rows(forecast_df, "item_id", "status", "mean") == [
        (1, "fallback", 5),
        (2, "fitted", 4),
    ]


def test_fit_uses_all_training_rows_and_horizon_steps(spark, tmp_path, monkeypatch):
    original_fit = RandomForestRegressor.fit
    row_counts = []

    def count_and_fit(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", count_and_fit)
    source = write_tables(tmp_path, daily_series=series_rows(1, range(107)))
    forests.forest_train_evaluate(spark, source)
    forests.forest_multi_step_forecast(spark, source)
    # Of the 101 forecast origins with a week of history, 100 have a label at step 1, 99 at step 2, and so on.
    assert row_counts == [80, sum(range(91, 101))]


def test_multi_step_forecast_varies_by_horizon_step(spark, tmp_path):
    rng = np.random.default_rng(5)
    values = np.zeros((40, 150))
    for t in range(1, 150):
        values[:, t] = 0.6 * values[:, t - 1] + rng.normal(size=40)
    values[:, -1] = 2.5
    source = write_tables(
        tmp_path,
        daily_series=[
            row
            for item_id in range(40)
            for row in series_rows(item_id, values[item_id])
        ],
    )
    mean_by_step = (
        to_sorted_pandas(forests.forest_multi_step_forecast(spark, source))
        .groupby("step")["mean"]
        .mean()
    )
    assert mean_by_step[1] > mean_by_step[5] + 0.3
