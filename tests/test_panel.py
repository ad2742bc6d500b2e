"""Tests that series are prepared for training and backtests with minimal shuffling."""

from ratecast import SeriesSpec
from ratecast.operators.series import lag_past_covariates
from ratecast.operators.splits import with_series_counts
from tests.made_up import make_series_df, day


def test_lags_past_covariates_across_gaps_without_join(spark):
    rows = [
        (1, day(0), 1.0, 10.0, 100.0),
        (1, day(1), 2.0, None, 200.0),
        (1, day(3), None, 30.0, None),
    ]
    spec = SeriesSpec(known_covariates=("known",), past_covariates=("past",))
    panel_df = lag_past_covariates(make_series_df(spark, rows), spec, 2)
    assert list(map(tuple, panel_df.orderBy("ts").collect())) == [
        (1, day(0), 1, 10, None),
        (1, day(1), 2, None, None),
        (1, day(2), None, None, 100),
        (1, day(3), None, 30, 200),
        (1, day(5), None, None, None),
    ]
    assert (
        "Join"
        not in with_series_counts(panel_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
