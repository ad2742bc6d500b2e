"""Tests for ARIMA signal recovery on synthetic data, holdout accuracy, diagnostics and decomposition."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from ratecast import SeriesSpec
from ratecast.plans import arima as jobs
from tests.comparison import to_sorted_pandas, rms, read_reference_series
from tests.made_up import WEEKLY_PATTERN, day, series_rows, weekly_values, write_tables

HOLIDAYS = [20, 75, 130, 170]


def simulate_arma(seed, n, ar=0.0, ma=0.0):
    shocks = np.random.default_rng(seed).normal(size=n)
    values = np.zeros(n)
    for t in range(1, n):
        values[t] = ar * values[t - 1] + shocks[t] + ma * shocks[t - 1]
    return values


def make_synthetic_rows():
    values = weekly_values(np.random.default_rng(3), 200, slope=0.05)
    values[HOLIDAYS] += 20
    return series_rows(1, values)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a job runner over one series with known components and several degenerate ones. Runs share stored models."""
    base_dir = tmp_path_factory.mktemp("planted")
    unfittable = [[0.1] * 60, [5], range(33), [np.nan] * 40]
    noiseless = [
        range(60),
        np.resize(WEEKLY_PATTERN, 70),
        [0] * 40 + [1] * 20,
        np.arange(60) == HOLIDAYS[0],
    ]
    degenerate = unfittable + noiseless
    rows = make_synthetic_rows() + [
        row
        for item_id, values in enumerate(degenerate, 2)
        for row in series_rows(item_id, values)
    ]
    source = write_tables(
        base_dir,
        daily_series=rows,
        holidays=[("TW", day(n), "feast") for n in HOLIDAYS],
    )
    return lambda job, **settings: to_sorted_pandas(
        job(spark, source, output_dir=source, **settings)
    )


@pytest.fixture(scope="module")
def sampled(spark, sample_tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("models"))
    return lambda job: to_sorted_pandas(
        job(spark, sample_tables, output_dir=output_dir)
    )


def test_recovers_trend_weekly_and_holiday_components(planted):
    components = planted(jobs.arima_explain).query("item_id == 1").set_index("ts")
    assert list(components.weekly[:7]) == pytest.approx(WEEKLY_PATTERN, abs=0.4)
    assert components.holiday[components.holiday != 0].to_dict() == pytest.approx(
        {day(n): 20 for n in HOLIDAYS}, rel=0.1
    )
    assert components.trend[day(189)] == pytest.approx(50 + 0.05 * 189, abs=0.7)


def test_degenerate_series_fall_back_or_fit_without_failing(planted):
    forecast = planted(jobs.arima_forecast, horizon=3, confidence=0.5)
    assert np.isfinite(forecast[["mean", "std_error", "lower", "upper"]]).all(axis=None)
    fallbacks = (
        forecast.query("status == 'fallback'").groupby("item_id")["mean"].agg(set)
    )
    assert fallbacks.to_dict() == {2: {0.1}, 3: {5}, 4: {25}}
    assert list(forecast.query("item_id == 6")["mean"]) == pytest.approx(
        [48, 49, 50], abs=0.5
    )
    assert list(forecast.upper - forecast["mean"]) == pytest.approx(
        list(0.67449 * forecast.std_error), abs=1e-5
    )
    models = planted(jobs.arima_diagnostics).set_index("item_id")
    assert list(models.index) == [1, 2, 3, 4, 6, 7, 8, 9]
    assert models.loc[[2, 3, 4], "p":].isna().all(axis=None)
    assert np.isfinite(models.aic[[1, 6, 7, 8, 9]]).all()


def test_model_is_independent_of_other_items_and_holdout_values(
    spark, planted, tmp_path
):
    rows = make_synthetic_rows()[:160] + series_rows(1, [0] * 40, start=160)
    source = write_tables(
        tmp_path,
        daily_series=rows,
        holidays=[("XA", day(n), "feast") for n in HOLIDAYS],
    )
    isolated_model = to_sorted_pandas(
        jobs.arima_diagnostics(
            spark, source, model=jobs.ArimaSettings(holiday_region="XA")
        )
    )
    pd.testing.assert_frame_equal(
        isolated_model,
        planted(jobs.arima_diagnostics)[:1],
        check_dtype=False,
        rtol=1e-9,
    )


def test_reuses_stored_models_without_reading_series(spark, tmp_path):
    source = write_tables(tmp_path, daily_series=make_synthetic_rows(), holidays=[])
    run_diagnostics = partial(jobs.arima_diagnostics, spark, output_dir=source)
    assert (
        run_diagnostics(source).collect()
        == run_diagnostics(str(tmp_path / "nowhere")).collect()
    )


def test_holdout_accuracy_and_interval_coverage(sampled, sample_tables):
    series = read_reference_series(sample_tables)
    last_train_values = (
        series[(series.pos - 1) / np.maximum(series.n - 1, 1) <= 0.8]
        .groupby("item_id")
        .y.last()
    )
    scored = sampled(jobs.arima_forecast).merge(series)
    fitted = scored.query("status == 'fitted'")
    assert len(fitted) >= 1000
    assert (
        abs(fitted["mean"] - fitted.y).mean()
        <= 0.75 * abs(fitted.item_id.map(last_train_values) - fitted.y).mean()
    )
    assert 0.8 <= fitted.y.between(fitted.lower, fitted.upper).mean() <= 0.98

    scores = sampled(jobs.arima_holdout_scores)
    assert list(scores.rmse) == pytest.approx(
        list((scored["mean"] - scored.y).groupby(scored.item_id).agg(rms))
    )
    expected_coverage = (
        scored.y.between(scored.lower, scored.upper).groupby(scored.item_id).mean()
    )
    assert list(scores.coverage) == pytest.approx(list(expected_coverage))


def test_diagnostics_are_consistent_and_variance_is_below_random_walk(
    sampled, sample_tables
):
    models = sampled(jobs.arima_diagnostics).query("status == 'fitted'")
    train_values = (
        read_reference_series(sample_tables)
        .merge(models)
        .query("ts <= last_train_day")
        .groupby("item_id")
        .y
    )
    assert list(models.n_train) == list(train_values.size())
    assert (models.n_params > models.p + models.q).all()
    assert list(models.aic) == pytest.approx(
        list(2 * models.n_params - 2 * models.log_likelihood)
    )
    assert (
        models.variance.to_numpy() < train_values.agg(lambda y: y.diff().var())
    ).mean() >= 0.8


def test_decomposition_is_additive_with_small_remainder(sampled):
    components = sampled(jobs.arima_explain)
    total = (
        components.trend + components.weekly + components.holiday + components.remainder
    )
    assert (
        abs(total - components.actual.fillna(components["mean"])).max(skipna=False)
        < 1e-9
    )
    weekly = components.groupby(
        ["item_id", components.ts.map(lambda ts: ts.weekday())]
    ).weekly
    assert weekly.nunique().max() == 1
    assert abs(weekly.first().groupby("item_id").sum()).max() < 1e-12
    history = components.query("kind == 'history'")
    assert rms(history.remainder) <= 0.8 * rms(
        history.actual - history.groupby("item_id").actual.transform("mean")
    )


@pytest.mark.parametrize(("slope", "gap"), [(0.2, 21), (0.5, 60)])
def test_drift_and_intervals_account_for_date_gaps(spark, tmp_path, slope, gap):
    rng = np.random.default_rng(gap)
    complete_series = [
        series_rows(item_id, weekly_values(rng, 200 + gap, slope=slope))
        for item_id in range(50)
    ]
    rows_with_gap = [
        row for rows in complete_series for row in rows[:80] + rows[80 + gap :]
    ]
    source = write_tables(tmp_path, daily_series=rows_with_gap, holidays=[])
    scores = to_sorted_pandas(
        jobs.arima_holdout_scores(spark, source, output_dir=source)
    )
    assert 0.8 <= scores.coverage.mean() <= 0.98
    assert scores.mae.mean() < 0.3
    components = to_sorted_pandas(jobs.arima_explain(spark, source, output_dir=source))
    drifts = (
        components.query("kind == 'forecast'")
        .groupby("item_id")
        .trend.agg(lambda trend: trend.diff().iloc[-1])
    )
    assert drifts.median() == pytest.approx(slope, rel=0.02)
    assert set(components.query("kind == 'history'").groupby("item_id").size()) == {160}
    assert set(
        to_sorted_pandas(
            jobs.arima_diagnostics(spark, source, output_dir=source)
        ).n_train
    ) == {160}


def test_rejects_stored_models_with_different_target(planted):
    planted(jobs.arima_diagnostics)
    with pytest.raises(ValueError, match="other settings.*trip_per_user"):
        planted(jobs.arima_holdout_scores, spec=SeriesSpec(target="fare_index"))
