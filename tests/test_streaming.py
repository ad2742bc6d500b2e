"""Tests that streams and incremental loads match batch results across micro-batches, crashes and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratecast import CohortSettings
from ratecast.sources.store import StoredTable, VersionLog
from ratecast.streaming import cohorts, cohorts_sql, series, series_sql
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import (
    CONTROL,
    day,
    make_timestamp,
    generate_edge_case_tables,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects a single crash just before or after a table's next commit."""
    original_publish = VersionLog.publish
    pending_crashes = []

    def publish_with_crash(version_log, record):
        table_name, after_commit = (
            pending_crashes[0] if pending_crashes else (None, None)
        )
        should_crash = version_log.path.endswith(f"/{table_name}")
        if after_commit or not should_crash:
            original_publish(version_log, record)
        if should_crash:
            pending_crashes.clear()
            raise SimulatedCrash("stopped on purpose")

    monkeypatch.setattr(VersionLog, "publish", publish_with_crash)
    return lambda table_name, after_commit: pending_crashes.append(
        (table_name, after_commit)
    )


@pytest.mark.parametrize(
    ("job", "sql", "streamed", "result_table"),
    [
        (
            cohorts.stream_control_daily_rate,
            cohorts_sql.STREAM_CONTROL_DAILY_RATE,
            ["trips"],
            "streamed_daily_rate",
        ),
        (
            cohorts.stream_cohort_sizes,
            cohorts_sql.STREAM_COHORT_SIZES,
            ["assignments", "eligible_users"],
            "streamed_cohort_sizes",
        ),
        (
            cohorts.stream_trip_ingest,
            cohorts_sql.STREAM_TRIP_INGEST,
            ["trips"],
            "clean_trips",
        ),
        (
            series.stream_latest_features,
            series_sql.STREAM_LATEST_FEATURES,
            ["series_feed"],
            "latest_features",
        ),
        (
            series.stream_forecast_monitor,
            series_sql.STREAM_FORECAST_MONITOR,
            ["series_feed"],
            "forecast_monitor",
        ),
    ],
    ids=["rate", "sizes", "ingest", "features", "monitor"],
)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, stop_at, job, sql, streamed, result_table
):
    tables = generate_edge_case_tables()
    source = write_tables(
        tmp_path,
        **{name: rows for name, rows in tables.items() if name not in streamed},
    )
    output_dir = str(tmp_path / "output")

    write_tables(tmp_path, **{name: tables[name][::2] for name in streamed})
    stop_at(result_table, after_commit=True)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(spark, source, output_dir=output_dir)
    assert_same_rows(job(spark, source, output_dir=output_dir), run_sql(sql, source))

    write_tables(tmp_path, **{name: tables[name][1::2] for name in streamed})
    stop_at(result_table, after_commit=False)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(spark, source, output_dir=output_dir)
    assert_same_rows(job(spark, source, output_dir=output_dir), run_sql(sql, source))


def test_corrected_actual_fully_replaces_old_value_and_preserves_other_scores(
    spark, tmp_path
):
    source = write_tables(
        tmp_path, forecast_log=[(1, "model", 0, day(0), day(n), 10.0) for n in (1, 2)]
    )

    def ingest_and_score(base_id, *values):
        rows = [
            (base_id + n, 1, f"{day(n)} 23:30:00", None, value, make_timestamp(base_id))
            for n, value in enumerate(values, 1)
        ]
        write_tables(tmp_path, series_feed=rows)
        return collect_sorted_rows(
            series.stream_forecast_monitor(
                spark, source, output_dir=f"{source}/output"
            ),
            "n_scored",
            "rmse",
        )

    assert ingest_and_score(10, None) == []
    ingest_and_score(20, 1e15, 13.0)
    assert ingest_and_score(30, 7.0) == [(2, 3.0)]


def test_stream_raises_when_existing_table_has_no_checkpoint(
    spark, odd_tables, tmp_path
):
    StoredTable(spark, str(tmp_path), "clean_trips").append(spark.range(1), batch=5)
    with pytest.raises(FileNotFoundError, match="progress"):
        cohorts.stream_trip_ingest(spark, odd_tables, output_dir=str(tmp_path))


def test_invalid_rows_are_quarantined(spark, odd_tables, tmp_path):
    cohorts.stream_trip_ingest(spark, odd_tables, output_dir=str(tmp_path))
    null_id_trips = run_sql(
        "SELECT *, 'null_trip_id' AS reason FROM trips WHERE trip_id IS NULL",
        odd_tables,
    )
    assert_same_rows(
        StoredTable(spark, str(tmp_path), "clean_trips_quarantine").read(),
        null_id_trips,
    )

    series.stream_latest_features(spark, odd_tables, output_dir=str(tmp_path))
    reasons_df = (
        StoredTable(spark, str(tmp_path), "latest_features_quarantine")
        .read()
        .select("reason")
        .distinct()
    )
    assert collect_sorted_rows(reasons_df) == [
        ("bad_time",),
        ("bad_value",),
        ("null_item",),
    ]


def test_incremental_loads_resume_after_crash_and_apply_exactly_once(
    spark, odd_tables, tmp_path, stop_at
):
    def run_job():
        return cohorts.incremental_daily_rate(
            spark, odd_tables, output_dir=str(tmp_path)
        )

    rates_table = StoredTable(spark, str(tmp_path), "incremental_daily_rate")
    for after_commit in (True, False):
        stop_at("incremental_daily_rate", after_commit)
        with pytest.raises(SimulatedCrash):
            run_job()
    assert list(rates_table.notes()) == ["1"]

    expected = run_sql(cohorts_sql.INCREMENTAL_DAILY_RATE, odd_tables)
    assert_same_rows(run_job(), expected)
    data_dirs = rates_table.versions.live_folders()
    assert (
        spark.read.parquet(data_dirs[-1]).count()
        == expected["last_load"].to_pylist().count(3)
        < expected.num_rows
    )
    assert_same_rows(run_job(), expected)
    assert rates_table.versions.live_folders() == data_dirs


def test_late_arriving_trips_are_counted_on_next_run(spark, tmp_path):
    source = write_tables(
        tmp_path,
        assignments=[(1, day(0), CONTROL)],
        eligible_users=[(1, day(0))],
        test_trips=[],
    )

    def add_trip_and_run(trip_id, load_day, cutoffs, **job_kwargs):
        write_tables(
            tmp_path, trips=[(trip_id, 1, day(1), 1, None, make_timestamp(load_day))]
        )
        job_kwargs |= {
            "load_cutoffs": tuple(map(day, cutoffs)),
            "output_dir": f"{source}/output",
        }
        return collect_sorted_rows(
            cohorts.incremental_daily_rate(spark, source, **job_kwargs),
            "trip_count",
            "last_load",
        )

    assert add_trip_and_run(1, 2, [5]) == [(1, 1)]
    assert add_trip_and_run(2, 7, [5, 10]) == [(2, 2)]
    assert add_trip_and_run(3, 12, [5, 10]) == [(3, 3)]
    assert add_trip_and_run(4, 3, [5, 10]) == [(4, 3)]
    with pytest.raises(ValueError, match="other settings.*cohort_days"):
        add_trip_and_run(5, 12, [5, 10], cohort=CohortSettings(cohort_days=3))


@pytest.mark.parametrize(
    ("job", "sql", "stored"),
    [
        (cohorts.stream_trip_ingest, cohorts_sql.STREAM_TRIP_INGEST, "clean_trips"),
        (
            series.stream_latest_features,
            series_sql.STREAM_LATEST_FEATURES,
            "latest_features_values",
        ),
        (
            series.stream_forecast_monitor,
            series_sql.STREAM_FORECAST_MONITOR,
            "forecast_monitor_values",
        ),
    ],
    ids=["ingest", "features", "monitor"],
)
def test_small_batch_does_not_scan_historical_files(spark, tmp_path, job, sql, stored):
    source = write_tables(tmp_path, **generate_edge_case_tables())
    output_dir = str(tmp_path / "output")
    job(spark, source, output_dir=output_dir)
    (data_dir,) = StoredTable(spark, output_dir, stored).versions.live_folders()
    original_files = {
        path: path.read_bytes() for path in Path(data_dir).rglob("*.parquet")
    }
    assert original_files

    # Corrupt the existing files so that the next batch fails if it reads any of them.
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    delivery = (9000, 1, str(day(170)), None, 0.5, make_timestamp(200))
    write_tables(
        tmp_path,
        series_feed=[delivery],
        trips=[(1, 2, day(3), 1, None, make_timestamp(400))],
    )
    result_df = job(spark, source, output_dir=output_dir)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert_same_rows(result_df, run_sql(sql, source))
