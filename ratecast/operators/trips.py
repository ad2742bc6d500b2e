"""Filter valid trips, attribute them to cohorts, and aggregate counts over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratecast.functions.calendar import HOUR
from ratecast.functions.counting import distinct_sketch
from ratecast.functions.expressions import named, not_null
from ratecast.operators.grouping import repartition_by_key, summarize_by_key
from ratecast.operators.joins import HotKeys, lookup_join
from ratecast.operators.series import forward_fill_periods
from ratecast.settings import CohortSettings

# Deduplicate to the latest record per trip, keeping the earliest ``first_loaded_at``. Applying this
# incrementally gives the same result as a single pass.
LATEST_RECORDS_SQL = """
    SELECT trip_id, latest.user_id, latest.trip_date, latest.rider_note, latest.loaded_at, first_loaded_at
    FROM (
        SELECT trip_id, max(struct(loaded_at, trip_date, user_id, rider_note)) AS latest,
            min(first_loaded_at) AS first_loaded_at
        FROM {rows} GROUP BY trip_id
    )"""

_MEMBERSHIP_JOIN_KEYS = ["user_id", "block"]


def real_trips(
    trips: DataFrame, test_trips: DataFrame, *, profile: HotKeys | None = None
) -> DataFrame:
    """Return rows with a non-null ``trip_id`` that is not in ``test_trips``.

    Follows SQL ``NOT IN`` semantics: a null ID in ``test_trips`` makes the result empty. Nulls are
    checked separately because Spark's null-aware anti join broadcasts the right side regardless of size.
    """
    trips_with_id = trips.filter("trip_id IS NOT NULL")
    non_test_trips = lookup_join(
        trips_with_id,
        _select_test_trip_ids(test_trips),
        ["trip_id"],
        "left_anti",
        profile=profile,
    )
    return non_test_trips.filter(~test_trips.filter("trip_id IS NULL").exists())


def attribute_trips(
    trips: DataFrame,
    test_trips: DataFrame,
    memberships: DataFrame,
    cohort: CohortSettings,
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each non-test trip in the date range to all of its user's memberships active on the trip date.

    Duplicate trips are preserved. For streaming input, ``profile`` is a table of historical trips used
    to detect hot keys (high-volume riders).
    """

    def select_valid_trips(df: DataFrame) -> DataFrame:
        valid_df = df.filter(
            f"{cohort.in_range('trip_date')} AND {not_null('trip_id', 'user_id')}"
        )
        return valid_df.select("trip_id", "user_id", "trip_date")

    hot_keys = HotKeys(
        _with_date_block(
            select_valid_trips(trips if profile is None else profile), cohort
        ),
        _MEMBERSHIP_JOIN_KEYS,
        ["trip_id"],
    )
    return real_trips(
        join_memberships(select_valid_trips(trips), memberships, cohort, hot_keys),
        test_trips,
        profile=hot_keys,
    )


def join_memberships(
    trips: DataFrame,
    memberships: DataFrame,
    cohort: CohortSettings,
    profile: DataFrame | HotKeys,
) -> DataFrame:
    """Join trips on ``user_id`` to the memberships active on their ``trip_date``.

    This is a binned range join. Dates are bucketed into cohort-length blocks, so a membership spans
    at most two blocks and each trip is compared only with memberships in its own block.
    """
    end_date_expr = f"date_add(experiment_date, {cohort.cohort_days - 1})"
    blocks_expr = f"sequence({_date_block_expr('experiment_date', cohort)}, {_date_block_expr(end_date_expr, cohort)})"
    return lookup_join(
        _with_date_block(trips, cohort),
        memberships.selectExpr("*", f"explode({blocks_expr}) AS block"),
        _MEMBERSHIP_JOIN_KEYS,
        condition=f"trip_date BETWEEN experiment_date AND {end_date_expr}",
        profile=(
            profile
            if isinstance(profile, HotKeys)
            else _with_date_block(profile, cohort)
        ),
    ).drop("block")


def trace_attribution(attributed_trips: DataFrame) -> DataFrame:
    """Return one row per trip record and cohort, with its day offset and number of matching cohorts."""
    return (
        attributed_trips.groupBy("trip_id", "user_id", "trip_date")
        .agg(*named(cohorts="collect_set(experiment_date)"))
        .selectExpr("*", "explode(cohorts) AS experiment_date")
        .select(
            "*",
            *named(
                day_offset="datediff(trip_date, experiment_date)",
                n_cohorts="bigint(size(cohorts))",
            ),
        )
        .drop("cohorts")
    )


def daily_counts(trips: DataFrame, test_trips: DataFrame) -> DataFrame:
    """Count raw rows, rows with a null ID, test trips, real trips and riders per day."""
    dated_trips = trips.filter("trip_date IS NOT NULL").select(
        "trip_date", "trip_id", "user_id"
    )
    test_trip_ids = (
        _select_test_trip_ids(test_trips).distinct().selectExpr("*", "true AS is_test")
    )
    flagged_trips = lookup_join(dated_trips, test_trip_ids, ["trip_id"], "left")
    is_real = "trip_id IS NOT NULL AND is_test IS NULL"
    trips_by_day = (
        flagged_trips.groupBy("trip_date", "trip_id", "is_test")
        .agg(*named(copies="count(*)"))
        .groupBy("trip_date")
        .agg(
            *named(
                n_rows="sum(copies)",
                null_id_rows="sum(if(trip_id IS NULL, copies, 0))",
                test_trip_count="count(is_test)",
                trip_count=f"count_if({is_real})",
            )
        )
    )
    riders_by_day = (
        flagged_trips.filter(is_real)
        .groupBy("trip_date")
        .agg(*named(rider_count="count(DISTINCT user_id)"))
    )
    return trips_by_day.join(riders_by_day, "trip_date", "left").fillna(0)


def hourly_counts(
    trips: DataFrame, test_trips: DataFrame, cohort: CohortSettings
) -> DataFrame:
    """Count trips and riders per market and hour, zero-filling between each market's first and last trip."""
    trips_in_range = trips.filter(f"""market_id IS NOT NULL
        AND started_at >= TIMESTAMP_NTZ '{cohort.first_day}'
        AND started_at < TIMESTAMP_NTZ '{cohort.last_day}' + INTERVAL 1 DAY""").select(
        "trip_id", "user_id", "market_id", *named(period=HOUR.period("started_at"))
    )
    group_cols = ["market_id", "period"]

    def count_distinct_ids(df: DataFrame) -> DataFrame:
        # Two distinct counts in one aggregation would require two extra shuffles.
        ids = df.selectExpr(
            *group_cols, "stack(2, trip_id, NULL, NULL, user_id) AS (trip_id, user_id)"
        )
        return (
            ids.distinct()
            .groupBy(group_cols)
            .agg(*named(trips="count(trip_id)", riders="count(user_id)"))
        )

    active_hours = summarize_by_key(
        real_trips(trips_in_range, test_trips),
        group_cols,
        count_distinct_ids,
        profile=trips_in_range,
    )
    n_markets = trips_in_range.selectExpr("approx_count_distinct(market_id)").first()[0]
    n_hours = ((cohort.last_day - cohort.first_day).days + 1) * HOUR.season
    trip_count = "if(age = 0, trips, 0)"
    return forward_fill_periods(
        repartition_by_key(active_hours, ["market_id"], n_markets * n_hours),
        ["market_id"],
    ).select(
        "market_id",
        *named(
            hour_start=HOUR.start("period"),
            trip_count=trip_count,
            rider_count="if(age = 0, riders, 0)",
            week_ago_count=f"lag({trip_count}, {7 * HOUR.season}) OVER (PARTITION BY market_id ORDER BY period)",
        ),
    )


def rider_sketches(
    trips: DataFrame, test_trips: DataFrame, cohort: CohortSettings
) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of distinct ``riders`` per market and day."""
    valid_trips = trips.filter(
        f"{cohort.in_range('trip_date')} AND {not_null('user_id', 'market_id')}"
    )
    return (
        real_trips(valid_trips, test_trips)
        .groupBy("market_id", *named(ts="trip_date"))
        .agg(*named(riders=distinct_sketch("user_id")))
    )


def estimate_rolling_riders(
    sketches: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Estimate ``riders_<n_days>``, the distinct riders in each trailing window, by merging daily sketches."""
    estimate_exprs = {
        f"riders_{n_days}": f"""hll_sketch_estimate(hll_union_agg(riders) OVER (
            PARTITION BY market_id ORDER BY ts RANGE BETWEEN {n_days - 1} PRECEDING AND CURRENT ROW))"""
        for n_days in window_sizes
    }
    return sketches.select("market_id", "ts", *named(**estimate_exprs))


def _select_test_trip_ids(test_trips: DataFrame) -> DataFrame:
    return test_trips.filter("trip_id IS NOT NULL").select("trip_id")


def _date_block_expr(date_expr: str, cohort: CohortSettings) -> str:
    return f"datediff({date_expr}, DATE '{cohort.first_day}') DIV {cohort.cohort_days}"


def _with_date_block(trips: DataFrame, cohort: CohortSettings) -> DataFrame:
    return trips.selectExpr("*", f"{_date_block_expr('trip_date', cohort)} AS block")
