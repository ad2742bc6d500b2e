"""Cohort membership and daily coverage.

*Members* are distinct rows of ``user_id``, ``experiment_date`` and any ``group_cols`` that
distinguish cohorts on the same date, such as the arm or the market.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import named, not_null
from ratecast.settings import CohortSettings

_ASSIGNMENT_KEY = ["user_id", "experiment_date"]


def filter_cohort_rows(
    df: DataFrame, settings: CohortSettings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the non-null assignment or eligibility keys within the date range, without deduplicating."""
    key_cols = [*_ASSIGNMENT_KEY, *group_cols]
    return df.filter(
        f"{settings.in_range('experiment_date')} AND {not_null(*key_cols)}"
    ).select(key_cols)


def members(
    assignments: DataFrame,
    eligible: DataFrame,
    settings: CohortSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the assigned users who were eligible on their assignment date.

    Rows are deduplicated before the shuffle so that heavily duplicated rows cannot skew a task.
    """
    if group_cols:
        return (
            filter_cohort_rows(assignments, settings, group_cols)
            .distinct()
            .join(
                filter_cohort_rows(eligible, settings).distinct(),
                _ASSIGNMENT_KEY,
                "left_semi",
            )
        )
    # Without grouping columns, a single aggregation replaces two aggregations and a join.
    assigned_df = filter_cohort_rows(assignments, settings).selectExpr(
        "*", "true AS is_assignment"
    )
    union_df = assigned_df.union(
        filter_cohort_rows(eligible, settings).selectExpr("*", "false")
    )
    flagged_df = union_df.groupBy(_ASSIGNMENT_KEY).agg(
        *named(in_both="min(is_assignment) < max(is_assignment)")
    )
    return flagged_df.filter("in_both").select(_ASSIGNMENT_KEY)


def control_members(
    assignments: DataFrame,
    eligible: DataFrame,
    settings: CohortSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the members whose ``treatment`` exactly matches the control arm label."""
    return members(
        assignments.filter(F.col("treatment") == settings.control_arm),
        eligible,
        settings,
        group_cols,
    )


def cohort_sizes(
    cohort_members: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``user_count`` of each cohort."""
    return cohort_members.groupBy(*group_cols, "experiment_date").agg(
        *named(user_count="count(*)")
    )


def cohort_days(cohorts: DataFrame, settings: CohortSettings) -> DataFrame:
    """Explode each row into one row per in-range day that its cohort covers, adding ``ts`` and ``day_offset``.

    This allows an equi-join on ``ts`` instead of a range join, which Spark would run as a nested loop.
    """
    return (
        cohorts.selectExpr(
            "*", f"explode(sequence(0, {settings.cohort_days - 1})) AS day_offset"
        )
        .selectExpr("*", "date_add(experiment_date, day_offset) AS ts")
        .filter(settings.in_range("ts"))
    )


def day_coverage(
    cohort_members: DataFrame, settings: CohortSettings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the cohort count, total cohort size, distinct user count and latest cohort for each covered day.

    Each user-day is attributed to the user's most recent cohort. The distinct user count is then a
    simple sum, which avoids exploding members into one row per day.
    """
    next_cohort = f"lead(experiment_date) OVER (PARTITION BY {', '.join([*group_cols, 'user_id'])} ORDER BY experiment_date)"
    spans_df = (
        cohort_members.selectExpr(
            "*",
            f"least({settings.cohort_days}, datediff({next_cohort}, experiment_date)) AS owned_days",
        )
        .groupBy(*group_cols, "experiment_date", "owned_days")
        .agg(*named(users="count(*)"))
    )
    return (
        cohort_days(spans_df, settings)
        .groupBy(*group_cols, "ts")
        .agg(
            *named(
                n_cohorts="bigint(size(collect_set(day_offset)))",
                summed_size="sum(users)",
                distinct_users="sum(if(day_offset < owned_days, users, 0))",
                latest_cohort="max(experiment_date)",
            )
        )
    )


def calendar_coverage(cohort_members: DataFrame, settings: CohortSettings) -> DataFrame:
    """Return ``day_coverage`` for every day in the date range, zero-filling days with no active cohort."""
    calendar = cohort_members.sparkSession.sql(
        "SELECT explode(sequence(:first_day, :last_day)) AS ts",
        args={"first_day": settings.first_day, "last_day": settings.last_day},
    )
    return calendar.join(day_coverage(cohort_members, settings), "ts", "left").fillna(0)


def arm_sizes(
    assignments: DataFrame, eligible: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Count assigned users per date and arm: in total, eligible, and eligible but also assigned to another arm."""
    eligible_keys_df = (
        filter_cohort_rows(eligible, settings)
        .distinct()
        .withColumn("is_eligible", F.lit(True))
    )
    return (
        filter_cohort_rows(assignments, settings, ["treatment"])
        .distinct()
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY user_id, experiment_date) AS n_arms"
        )
        .join(eligible_keys_df, _ASSIGNMENT_KEY, "left")
        .groupBy("experiment_date", "treatment")
        .agg(
            *named(
                assigned_users="count(*)",
                user_count="count(is_eligible)",
                contested_users="count_if(is_eligible AND n_arms > 1)",
                eligible_share="count(is_eligible) / count(*)",
            )
        )
    )
