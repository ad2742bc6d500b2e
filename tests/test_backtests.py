"""Tests for sliding-window backtests over series of different lengths."""

import logging
import random

import pytest

from ratecast import BacktestSettings, SeriesSpec
from ratecast.plans import backtests
from tests.comparison import collect_sorted_rows
from tests.made_up import day, series_rows, write_tables

SHORT_BACKTEST = BacktestSettings(test_size=0.5, horizon=2, stride=2)


@pytest.fixture
def uneven(tmp_path):
    rows = series_rows(1, [7, 8, 9, 10, 11, 13, 13, 19]) + series_rows(2, [4, 5, 5, 7])
    return write_tables(tmp_path, daily_series=rows)


def test_rmse_is_averaged_across_windows_not_pooled(spark, uneven, caplog):
    comparison_df = backtests.backtest_settings_comparison(
        spark, uneven, settings={"short": SHORT_BACKTEST}
    )
    assert tuple(comparison_df.filter("model_name = 'naive'").first())[
        2:
    ] == pytest.approx((2, 6, 3.056735, 4.242641))
    with caplog.at_level(logging.INFO, "ratecast"):
        backtests.baseline_backtest(spark, uneven, backtest=SHORT_BACKTEST)
    assert "naive: average RMSE 3.05673, by window {0: 1.8708" in caplog.text


def test_later_windows_include_items_with_no_remaining_test_rows(spark, uneven):
    windows_df = backtests.backtest_windows(
        spark, uneven, backtest=SHORT_BACKTEST
    ).filter("item_id = 2")
    assert collect_sorted_rows(windows_df) == [
        (0, 2, 0, 2, day(1), 2, day(2), day(3), 2),
        (1, 2, 2, 4, day(3), 0, None, None, 0),
    ]


@pytest.mark.parametrize(
    ("test_size", "horizon", "stride"),
    [(0.3, 1, 1), (0.5, 4, 3), (0.9, 3, 7), (0.25, 6, 2)],
)
def test_windows_match_list_slicing_reference(
    spark, tmp_path, test_size, horizon, stride
):
    rng = random.Random(1)
    dates_by_item = {
        length: sorted(map(day, rng.sample(range(60), length)))
        for length in (1, 2, 3, 9, 20, 41)
    }
    train_sizes = {
        item_id: int(len(dates) * (1 - test_size))
        for item_id, dates in dates_by_item.items()
    }
    expected = []
    for item_id, dates in dates_by_item.items():
        for offset in range(0, 41 - train_sizes[41] - horizon + 1, stride):
            history, future = (
                dates[: train_sizes[item_id] + offset],
                dates[train_sizes[item_id] + offset :][:horizon],
            )
            scorable = [
                ts for ts in future if history and (ts - history[-1]).days <= horizon
            ]
            expected.append(
                (
                    item_id,
                    offset,
                    len(history),
                    max(history, default=None),
                    len(future),
                    len(scorable),
                )
            )
    source = write_tables(
        tmp_path,
        daily_series=[
            (item_id, ts, 1.0)
            for item_id, dates in dates_by_item.items()
            for ts in dates
        ],
    )
    windows_df = backtests.backtest_windows(
        spark, source, backtest=BacktestSettings(test_size, horizon, stride)
    )
    assert (
        collect_sorted_rows(
            windows_df,
            "item_id",
            "start_offset",
            "n_history",
            "history_end",
            "n_future",
            "n_scorable",
        )
        == expected
    )


def test_stride_longer_than_horizon_skips_days(spark, uneven):
    settings = BacktestSettings(test_size=0.5, horizon=1, stride=3)
    covariates_df = backtests.backtest_future_covariates(
        spark, uneven, backtest=settings
    )
    assert collect_sorted_rows(covariates_df, "window_no", "item_id", "ts") == [
        (0, 1, day(4)),
        (0, 2, day(2)),
        (1, 1, day(7)),
    ]


@pytest.mark.parametrize(
    "job", [backtests.backtest_windows, backtests.baseline_backtest]
)
def test_result_is_empty_when_horizon_exceeds_every_test_split(spark, uneven, job):
    assert job(
        spark, uneven, backtest=BacktestSettings(test_size=0.5, horizon=5)
    ).isEmpty()


def test_future_covariates_are_empty_when_none_are_configured(spark, uneven):
    assert backtests.backtest_future_covariates(
        spark, uneven, spec=SeriesSpec(), backtest=SHORT_BACKTEST
    ).isEmpty()
