"""Tests for calendar frequencies, gap detection, column mapping and feed ingestion."""

import logging
import math
from datetime import date, datetime

import pytest

from ratecast import SeriesSpec
from ratecast.functions.calendar import frequency_named
from ratecast.operators.series import build_model_panel, to_series
from ratecast.plans import forecasts, series
from ratecast.session import create_local_df
from ratecast.sources.store import StoredTable
from tests.comparison import collect_sorted_rows
from tests.made_up import day, make_timestamp, series_rows, write_tables


@pytest.mark.parametrize(
    ("name", "time", "start", "following"),
    [
        (
            "hour",
            "2025-03-09 01:59:59",
            datetime(2025, 3, 9, 1),
            datetime(2025, 3, 9, 2),
        ),
        ("H", "1969-12-31 23:30:00", datetime(1969, 12, 31, 23), datetime(1970, 1, 1)),
        ("day", "2024-02-28 23:59:59", date(2024, 2, 28), date(2024, 2, 29)),
        ("week", "2025-08-24 12:00:00", date(2025, 8, 18), date(2025, 8, 25)),
        ("W", "1969-12-28 00:00:00", date(1969, 12, 22), date(1969, 12, 29)),
        ("month", "2025-12-31 23:00:00", date(2025, 12, 1), date(2026, 1, 1)),
    ],
)
def test_periods_ignore_session_time_zone(
    spark, configure, name, time, start, following
):
    configure("spark.sql.session.timeZone", "America/New_York")
    freq = frequency_named(name)
    literal = f"TIMESTAMP_NTZ '{time}'"
    result = spark.sql(
        f"SELECT {freq.floor(literal)}, {freq.start(f'{freq.period(literal)} + 1')}"
    ).first()
    assert tuple(result) == (start, following)


def test_rejects_unsupported_frequency():
    with pytest.raises(ValueError, match="fortnight"):
        SeriesSpec(frequency="fortnight")


def test_error_lists_all_missing_columns(spark, odd_tables):
    with pytest.raises(ValueError, match=r"\['shop', 'sales'\]"):
        forecasts.configured_columns_forecast(
            spark, odd_tables, spec=SeriesSpec(item="shop", target="sales")
        )


def test_supports_custom_column_names_and_string_timestamps(spark, tmp_path):
    rows = [("a", "2025-01-01 10:15:00", 1), ("a", "2025-01-01 12:00:00", 4)]
    create_local_df(
        spark, rows, "value string, `sold.at` string, ts int"
    ).write.parquet(f"{tmp_path}/sales.parquet")
    spec = SeriesSpec(
        "sales", item="value", time="sold.at", target="ts", frequency="hour"
    )
    forecast_df = forecasts.configured_columns_forecast(
        spark, str(tmp_path), spec=spec, horizon=1
    )
    assert forecast_df.columns[:5] == ["value", "sold.at", "step", "n_hours", "mean"]
    assert tuple(forecast_df.first())[:5] == ("a", datetime(2025, 1, 1, 13), 1, 3, 2.0)
    missing_df = series.missing_dates_check(spark, str(tmp_path), spec=spec)
    assert collect_sorted_rows(missing_df, "missing_day", "n_expected") == [
        ("2025-01-01 11:00:00", 3)
    ]


def test_mean_of_duplicate_values_is_exact(spark):
    df = create_local_df(
        spark, [(1, day(0), 0.1)] * 3, "item_id int, ts date, trip_per_user double"
    )
    assert to_series(df, SeriesSpec()).first().value == 0.1


def test_past_covariates_are_lagged_by_horizon(spark):
    rows = series_rows(1, [1, 2], [10, 20], [100, 200])
    df = create_local_df(
        spark,
        rows,
        "item_id int, ts date, trip_per_user double, known double, past double",
    )
    panel_df = build_model_panel(
        df,
        SeriesSpec(known_covariates=("known",), past_covariates=("past",)),
        horizon=1,
    )
    expected = [(day(0), 1, 10, None), (day(1), 2, 20, 100), (day(2), None, None, 200)]
    assert collect_sorted_rows(panel_df, "ts", "value", "x0", "x1") == expected


def test_missing_dates_are_table_wide_and_gap_runs_are_per_item(spark, tmp_path):
    source = write_tables(
        tmp_path, daily_series=[(1, day(n)) for n in (1, 2, 2, 5)] + [(2, day(3))]
    )
    assert collect_sorted_rows(series.missing_dates_check(spark, source)) == [
        (str(day(4)), day(1), day(5), 5, 5, 4, 1)
    ]
    assert collect_sorted_rows(series.series_gap_runs(spark, source)) == [
        (1, day(3), day(4), 2, 1)
    ]


@pytest.mark.parametrize("days", [[day(0), day(1)], [None], []])
def test_logs_summary_when_no_dates_are_missing(spark, tmp_path, caplog, days):
    source = write_tables(tmp_path, daily_series=[(1, ts) for ts in days])
    with caplog.at_level(logging.INFO, "ratecast"):
        assert series.missing_dates_check(spark, source).isEmpty()
    assert f"n_rows={len(days)}" in caplog.text
    assert "n_missing=0" in caplog.text


def test_invalid_deliveries_are_quarantined_with_raw_values(spark, tmp_path):
    valid_row = (1, 7, "2026-02-16", 10, 0.5, make_timestamp(0))
    invalid_rows = [
        (2, None, "soon", 10, 0.5, make_timestamp(0)),
        (3, 7, "soon", 10, None, make_timestamp(0)),
        (4, 7, "2026-02-16", 10, math.inf, make_timestamp(0)),
    ]
    series.series_feed_load(
        spark,
        write_tables(tmp_path, series_feed=[valid_row, *invalid_rows] * 2),
        output_dir=str(tmp_path),
    )
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path), "deliveries").read()
    ) == [(1, "7", datetime(2026, 2, 16), 10, 0.5)]
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path), "deliveries_quarantine").read()
    ) == [
        (*row, reason)
        for row, reason in zip(invalid_rows, ["null_item", "bad_time", "bad_value"])
    ]


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    def make_delivery(delivery_id, day_offset, value, received_offset):
        return (
            delivery_id,
            1,
            str(day(day_offset)),
            None,
            value,
            make_timestamp(received_offset),
        )

    newer = [
        make_delivery(1, 1, 20.0, 9),
        make_delivery(2, 2, 30.0, 5),
        make_delivery(9, 2, None, 9),
    ]
    older = [make_delivery(3, 1, 21.0, 8), make_delivery(4, 2, 31.0, 5)]
    output_dir = str(tmp_path / "output")
    for i, feed in enumerate([newer, older, newer + older]):
        source = write_tables(
            tmp_path / str(i), daily_series=series_rows(1, [1, 2]), series_feed=feed
        )
        merged_df = series.series_upsert(spark, source, output_dir=output_dir)
    expected = [
        (1, day(0), 1, None, "kept"),
        (1, day(1), 20, 1, "updated"),
        (1, day(2), 31, 4, "inserted"),
    ]
    assert collect_sorted_rows(merged_df) == expected
    assert collect_sorted_rows(
        StoredTable(spark, output_dir, "merged_series_quarantine").read(), "delivery_id"
    ) == [(9,)]
