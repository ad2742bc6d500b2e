"""Trips-per-user metrics by calendar day, by day of a cohort's window, and by experiment arm.

``attributed_trips`` is the result of ``trips.attribute_trips`` for the distinct users and dates in
``members``. A user may belong to any number of arms or markets, so those are joined only to
aggregated counts to limit fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.counting import exact_distinct
from ratecast.functions.expressions import named
from ratecast.operators.cohorts import cohort_days, cohort_sizes, day_coverage
from ratecast.operators.joins import HotKeys, lookup_join
from ratecast.operators.trips import join_memberships, real_trips
from ratecast.session import materialize
from ratecast.settings import CohortSettings

_TRIP_KEY = ["trip_id", "trip_date"]


def trips_per_day(
    attributed_trips: DataFrame, count: Callable[[str], str] = exact_distinct
) -> DataFrame:
    """Return the ``trip_count`` for each day ``ts``, pooled across the cohorts that cover it."""
    return attributed_trips.groupBy(*named(ts="trip_date")).agg(
        *named(trip_count=count("trip_id"))
    )


def trips_per_group(
    attributed_trips: DataFrame,
    members: DataFrame,
    settings: CohortSettings,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``trips_per_day`` for each arm, market or other grouping of the members.

    Single-rider trips are pre-aggregated to one row per rider and day before the membership join,
    with the minimum trip ID identifying the row.
    """
    trips = materialize(attributed_trips.select(*_TRIP_KEY, "user_id"))
    single_rider_trips, multi_rider_trips = _split_by_rider_conflict(
        trips, profile=trips
    )
    daily_rider_counts = single_rider_trips.groupBy("user_id", "trip_date").agg(
        *named(trip_id="min(trip_id)", trips="count(*)")
    )
    return (
        join_memberships(
            daily_rider_counts.unionByName(
                multi_rider_trips.selectExpr("*", "1L AS trips")
            ),
            members,
            settings,
            profile=trips,
        )
        .select(*group_cols, *_TRIP_KEY, "trips")
        .distinct()
        .groupBy(*group_cols, *named(ts="trip_date"))
        .agg(*named(trip_count="sum(trips)"))
    )


def rate_per_cohort(
    daily_counts: DataFrame,
    sizes: DataFrame,
    settings: CohortSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Divide each day's pooled trip count by the size of each cohort that covers the day.

    Overlapping cohorts produce multiple rows for a day, and days without trips are omitted.
    """
    return daily_counts.join(
        cohort_days(sizes, settings), [*group_cols, "ts"]
    ).selectExpr(
        *group_cols,
        "ts",
        "experiment_date",
        "user_count",
        "trip_count",
        "trip_count / user_count AS trip_per_user",
    )


def rate_per_day(
    attributed_trips: DataFrame,
    members: DataFrame,
    settings: CohortSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Divide each day's trip count by the number of distinct users covered that day.

    Returns one row per group and day, including days with zero trips.
    """
    user_counts = day_coverage(members, settings, group_cols).selectExpr(
        *group_cols, "ts", "distinct_users AS user_count"
    )
    return (
        user_counts.join(
            trips_per_group(attributed_trips, members, settings, group_cols),
            [*group_cols, "ts"],
            "left",
        )
        .fillna(0, ["trip_count"])
        .selectExpr("*", "trip_count / user_count AS trip_per_user")
    )


def response_curve(
    attributed_trips: DataFrame, members: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Return each cohort's trip count and rate by day offset, with its cumulative rate and rider count."""
    cohort_day_key = ["experiment_date", "day_offset"]
    trips_with_offset = attributed_trips.selectExpr(
        "*", "datediff(trip_date, experiment_date) AS day_offset"
    )
    trip_counts = trips_with_offset.groupBy(cohort_day_key).agg(
        *named(trip_count="count(DISTINCT trip_id)")
    )
    new_riders = (
        trips_with_offset.groupBy("experiment_date", "user_id")
        .agg(*named(day_offset="min(day_offset)"))
        .groupBy(cohort_day_key)
        .agg(*named(new_riders="count(*)"))
    )
    cumulative_window = "OVER (PARTITION BY experiment_date ORDER BY day_offset)"
    return (
        cohort_days(cohort_sizes(members), settings)
        .join(
            trip_counts.join(new_riders, cohort_day_key, "left"), cohort_day_key, "left"
        )
        .fillna(0, ["trip_count", "new_riders"])
        .select(
            *cohort_day_key,
            "user_count",
            "trip_count",
            *named(
                trip_per_user="trip_count / user_count",
                cumulative_rate=f"sum(trip_count) {cumulative_window} / user_count",
                riders_so_far=f"sum(new_riders) {cumulative_window}",
            ),
        )
    )


def arm_outcomes(attributed_trips: DataFrame, members: DataFrame) -> DataFrame:
    """Return the mean and sample variance of trips per member, and the rider share, by date and arm.

    Only riders have rows to aggregate; the formulas account for members with zero trips.
    """
    arm_key = ["experiment_date", "treatment"]
    rider_stats = (
        attributed_trips.groupBy("user_id", "experiment_date")
        .agg(*named(trips="count(DISTINCT trip_id)"))
        .join(members, ["user_id", "experiment_date"])
        .groupBy(arm_key)
        .agg(
            *named(
                riders="count(*)",
                trips="sum(trips)",
                rider_mean="avg(trips)",
                rider_variance="var_pop(trips)",
            )
        )
    )
    sum_squared_deviations = "riders * (rider_variance + rider_mean * rider_mean * (user_count - riders) / user_count)"
    return (
        cohort_sizes(members, ["treatment"])
        .join(rider_stats, arm_key, "left")
        .fillna(0)
        .select(
            *arm_key,
            "user_count",
            *named(
                mean_trips="trips / user_count",
                variance=f"try_divide({sum_squared_deviations}, user_count - 1)",
                rider_share="riders / user_count",
            ),
        )
    )


def lift_over_control(outcomes: DataFrame, settings: CohortSettings) -> DataFrame:
    """Compare each treatment arm in ``arm_outcomes`` with the control arm of the same date."""
    is_control = F.col("treatment") == settings.control_arm
    arm_stats = F.struct("user_count", "mean_trips", "variance", "rider_share")
    return (
        outcomes.withColumn(
            "control",
            F.max(F.when(is_control, arm_stats)).over(
                Window.partitionBy("experiment_date")
            ),
        )
        .filter(~is_control & F.isnotnull("control"))
        .select(
            "experiment_date",
            "treatment",
            "user_count",
            *named(
                control_count="control.user_count",
                mean_trips="mean_trips",
                control_mean="control.mean_trips",
                lift="mean_trips - control.mean_trips",
                std_error="sqrt(variance / user_count + control.variance / control.user_count)",
                rider_share_lift="rider_share - control.rider_share",
            ),
        )
    )


def calendar_activity(
    trips: DataFrame, test_trips: DataFrame, members: DataFrame
) -> DataFrame:
    """Count non-test trips and riders per cohort and day, including days outside the cohort's window.

    Trips by guests and by users in no cohort are grouped under a null ``experiment_date``. A user
    can be in many cohorts, so trips are pre-aggregated per rider and day to limit join fan-out.
    """
    cohort_day_key = ["experiment_date", "trip_date"]
    hot_keys = HotKeys(trips, ["trip_id"], _TRIP_KEY, ["user_id"])
    single_rider_trips, multi_rider_trips = _split_by_rider_conflict(
        real_trips(trips, test_trips, profile=hot_keys).select(*_TRIP_KEY, "user_id"),
        hot_keys,
    )
    daily_rider_counts = (
        single_rider_trips.selectExpr("user_id", "trip_date", "1 AS trips")
        .unionByName(multi_rider_trips.selectExpr("user_id", "trip_date", "0 AS trips"))
        .groupBy("user_id", "trip_date")
        .agg(*named(trips="sum(trips)"))
    )
    single_rider_counts = daily_rider_counts.join(
        members, "user_id", "left"
    ).selectExpr(*cohort_day_key, "trips", "user_id IS NOT NULL AS is_rider")
    multi_rider_counts = (
        lookup_join(multi_rider_trips, members, ["user_id"], "left", profile=hot_keys)
        .groupBy(cohort_day_key)
        .agg(*named(trips="count(DISTINCT trip_id)", is_rider="false"))
    )
    return (
        single_rider_counts.unionByName(multi_rider_counts)
        .groupBy(cohort_day_key)
        .agg(
            *named(
                days_since="datediff(trip_date, experiment_date)",
                trip_count="sum(trips)",
                rider_count="count_if(is_rider)",
            )
        )
    )


def _split_by_rider_conflict(
    trips: DataFrame, profile: DataFrame | HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split trips into deduplicated single-rider and multi-rider rows, treating a guest as a rider.

    Single-rider trip counts are additive across riders. Multi-rider trips must keep their IDs to
    avoid double counting.
    """
    trip_riders = (
        trips.groupBy(_TRIP_KEY)
        .agg(
            *named(
                user_id="min(user_id)",
                other_id="max(user_id)",
                has_guest="any(user_id IS NULL)",
            )
        )
        .selectExpr(
            *_TRIP_KEY,
            "user_id",
            "user_id IS NOT NULL AND (user_id < other_id OR has_guest) AS is_shared",
        )
    )
    multi_rider_trips = lookup_join(
        trips,
        trip_riders.filter("is_shared").select(_TRIP_KEY),
        _TRIP_KEY,
        "left_semi",
        profile=profile,
    )
    return (
        trip_riders.filter("NOT is_shared").drop("is_shared"),
        multi_rider_trips.distinct(),
    )
