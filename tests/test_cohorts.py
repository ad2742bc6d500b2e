"""Tests for cohort membership and trip attribution, using cases small enough to verify by hand."""

import pytest

from ratecast import CohortSettings
from ratecast.operators.trips import real_trips
from ratecast.plans import cohorts
from ratecast.plans.inputs import EXPERIMENT_TABLES, ExperimentData
from ratecast.session import create_local_df
from ratecast.sources.store import StoredTable
from ratecast.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.made_up import CONTROL, day, generate_edge_case_tables, write_tables

TWO_WEEKS = CohortSettings(first_day=day(1), last_day=day(14))

OVERLAPPING_COHORT_TABLES = {
    "assignments": [
        (user_id, day(start), arm)
        for user_id, start, arm in zip(
            [1, 1, 2, 3, 4, 1],
            [1, 1, 1, 1, 1, 5],
            [CONTROL] * 3 + ["offer"] + [CONTROL] * 2,
        )
    ],
    "eligible_users": [
        (user_id, day(start))
        for user_id, start in [(1, 1), (1, 1), (2, 1), (3, 1), (1, 5)]
    ],
    "trips": [
        (trip_id, user_id, day(offset))
        for trip_id, user_id, offset in zip(
            [100, 100, 101, 102, 103, 104, 105, 106, 107, 108, 109],
            [1, 1, 2, 3, 4, 1, 1, 2, 2, 1, 1],
            [1, 1, 1, 2, 2, 3, 6, 7, 8, 11, 12],
        )
    ],
    "test_trips": [(104,)],
}
EXPECTED_RATES = [
    (day(1), 2, 1.0),
    (day(6), 1, 1.0),
    (day(6), 2, 0.5),
    (day(7), 1, 1.0),
    (day(7), 2, 0.5),
    (day(11), 1, 1.0),
]


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", **OVERLAPPING_COHORT_TABLES)


def collect_rates(df):
    return collect_sorted_rows(df, "ts", "user_count", "trip_per_user")


def test_daily_rate_has_one_row_per_cohort_and_day_with_trips(spark, source):
    rates_df = cohorts.control_daily_rate(spark, source, cohort=TWO_WEEKS)
    assert collect_rates(rates_df) == EXPECTED_RATES
    assert [row.ts for row in rates_df.collect()] == [ts for ts, _, _ in EXPECTED_RATES]


@pytest.mark.parametrize("cohort_days", [1, 3, 30])
def test_attribution_matches_brute_force_reference(spark, odd_tables, cohort_days):
    tables = generate_edge_case_tables()
    cohort = CohortSettings(
        first_day=day(2), last_day=day(170), cohort_days=cohort_days
    )
    date_range = set(map(day, range(2, 171)))
    members = {row[:2] for row in tables["assignments"] if row[2] == CONTROL} & set(
        tables["eligible_users"]
    )
    expected = {
        (trip_id, user_id, ts, start)
        for trip_id, user_id, ts, *_ in tables["trips"]
        if trip_id
        and user_id
        and ts in date_range
        and (trip_id,) not in tables["test_trips"]
        for member_id, start in members
        if member_id == user_id
        and start in date_range
        and 0 <= (ts - start).days < cohort_days
    }
    attributed_df = cohorts.attributed_trips(spark, odd_tables, cohort=cohort)
    assert collect_sorted_rows(
        attributed_df, "trip_id", "user_id", "trip_date", "experiment_date"
    ) == sorted(expected)


def test_rerun_overwrites_previous_extract(spark, source, tmp_path):
    cohorts.control_daily_rate(
        spark, source, cohort=TWO_WEEKS, output_dir=str(tmp_path)
    )
    offer_cohort = CohortSettings(
        first_day=day(1), last_day=day(2), control_arm="offer", cohort_days=2
    )
    cohorts.control_daily_rate(
        spark, source, cohort=offer_cohort, output_dir=str(tmp_path)
    )
    assert collect_rates(
        StoredTable(spark, str(tmp_path), "control_daily_rate").read()
    ) == [(day(2), 1, 1.0)]


@pytest.mark.parametrize("job", [cohorts.control_daily_rate, cohorts.sql_extract])
def test_null_test_trip_id_excludes_all_trips(spark, source, tmp_path, job):
    write_tables(tmp_path / "source", test_trips=[(None,)])
    assert job(spark, source, cohort=TWO_WEEKS).isEmpty()


@pytest.mark.parametrize(
    ("listed", "kept"), [([2], [1]), ([2, 2, 7], [1]), ([2, None], []), ([], [1, 2])]
)
def test_real_trips_excludes_test_trips_and_null_ids(spark, listed, kept):
    trips_df, test_trips_df = (
        create_local_df(spark, [(n,) for n in ids], "trip_id bigint")
        for ids in ([1, 2, None], listed)
    )
    assert collect_sorted_rows(real_trips(trips_df, test_trips_df)) == [
        (n,) for n in kept
    ]


def test_reads_catalog_tables_with_string_ids_and_no_optional_columns(spark, source):
    spark.sql("CREATE DATABASE rides")
    for name in EXPERIMENT_TABLES:
        df = read_table(spark, source, name).drop(
            "market_id", "started_at", "loaded_at", "rider_note"
        )
        select_exprs = [
            f"concat('id-', {column}) AS {column}" if "_id" in column else column
            for column in df.columns
        ]
        df.selectExpr(select_exprs).write.saveAsTable(f"rides.{name}")
    assert (
        collect_rates(
            cohorts.control_daily_rate(spark, "catalog:rides", cohort=TWO_WEEKS)
        )
        == EXPECTED_RATES
    )


def test_sql_file_receives_settings_as_bind_parameters(spark, source, tmp_path):
    sql_path = tmp_path / "extract.sql"
    sql_path.write_text(
        "SELECT :control_arm AS arm, count(*) AS n FROM {trips} WHERE trip_date > :first_day"
    )
    cohort = CohortSettings(first_day=day(8), control_arm="it's quoted")
    assert collect_sorted_rows(
        cohorts.sql_extract(spark, source, cohort=cohort, sql_file=str(sql_path))
    ) == [("it's quoted", 2)]


def test_audit_error_lists_missing_columns(spark, tmp_path):
    source = write_tables(
        tmp_path,
        **{
            name: rows
            for name, rows in OVERLAPPING_COHORT_TABLES.items()
            if name != "assignments"
        },
    )
    spark.sql("SELECT 1L AS user_id, 1L AS market_id").write.parquet(
        f"{source}/assignments.parquet"
    )
    with pytest.raises(
        ValueError, match="assignments lacks .*experiment_date.*treatment"
    ):
        cohorts.source_quality_audit(spark, source)


def test_pushes_down_date_filters_and_prunes_unused_columns(
    spark, source, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    cohorts.control_series(ExperimentData(spark, source, TWO_WEEKS)).explain()
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual(trip_date,{day(1)})" in plan
    assert f"LessThanOrEqual(experiment_date,{day(14)})" in plan
    assert "rider_note" not in plan
    assert "NestedLoop" not in plan


def test_salting_preserves_predicate_pushdown_and_column_pruning(
    spark, source, no_broadcast, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    cohorts.hourly_market_series(spark, source).explain()
    cohorts.cohort_calendar_activity(spark, source).explain()
    plans = capsys.readouterr().out
    assert "SPARK_PARTITION_ID" in plans
    assert "GreaterThanOrEqual(started_at" in plans
    assert "GreaterThanOrEqual(trip_date" in plans
    assert "rider_note" not in plans


@pytest.mark.parametrize(
    "settings", [{"first_day": day(2), "last_day": day(1)}, {"cohort_days": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        CohortSettings(**settings)
