"""Data quality checks on the raw experiment tables, reported as ``table_name``, ``check_name``, ``n_found``.

Related tables are unioned and grouped by their shared key, which detects duplicate rows and
unmatched keys in one shuffle, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.expressions import named, not_null
from ratecast.operators.grouping import summarize_by_key

_KEY_COLUMNS = ("trip_id", "user_id", "trip_date", "experiment_date")


def audit_trips(trips: DataFrame, test_trips: DataFrame) -> DataFrame:
    """Run row-level checks on both tables, and count trips with conflicting records and unmatched test trips."""
    return _audit_tables(
        {"trips": trips, "test_trips": test_trips},
        key=["trip_id"],
        conflict="min(user_id) < max(user_id) OR min(trip_date) < max(trip_date)",
        key_checks={
            ("trips", "conflicting_trips"): "has_conflict",
            ("test_trips", "unknown_trips"): "trips_rows = 0",
        },
    )


def audit_assignments(assignments: DataFrame, eligible: DataFrame) -> DataFrame:
    """Run row-level checks on both tables, and count users in multiple arms and unassigned eligible users."""
    return _audit_tables(
        {"assignments": assignments, "eligible_users": eligible},
        key=["user_id", "experiment_date"],
        conflict="min(treatment) < max(treatment)",
        key_checks={
            ("assignments", "conflicting_arms"): "has_conflict",
            ("eligible_users", "never_assigned"): "assignments_rows = 0",
        },
    )


def _audit_tables(
    tables: dict[str, DataFrame],
    key: list[str],
    conflict: str,
    key_checks: dict[tuple[str, str], str],
) -> DataFrame:
    left_df, right_df = (_with_audit_columns(name, df) for name, df in tables.items())
    row_checks = {
        "rows": "copies",
        "repeated_rows": "copies - 1",
        "null_keys": "if(has_keys, 0, copies)",
    }
    per_key_exprs = {
        f"{name}_{check}": f"sum(if(table_name = '{name}', {count_expr}, 0))"
        for name in tables
        for check, count_expr in row_checks.items()
    }
    totals = {
        (name, check): f"coalesce(sum({name}_{check}), 0)"
        for name in tables
        for check in row_checks
    }
    totals |= {
        check: f"count_if({not_null(*key)} AND {condition})"
        for check, condition in key_checks.items()
    }
    result_structs = ", ".join(
        f"struct('{name}' AS table_name, '{check}' AS check_name, {total} AS n_found)"
        for (name, check), total in totals.items()
    )

    def aggregate_checks(df: DataFrame) -> DataFrame:
        row_counts_df = df.groupBy(df.columns).agg(*named(copies="count(*)"))
        return row_counts_df.groupBy(key).agg(
            *named(has_conflict=conflict, **per_key_exprs)
        )

    return (
        summarize_by_key(
            left_df.unionByName(right_df, allowMissingColumns=True),
            key,
            aggregate_checks,
        )
        .selectExpr(f"array({result_structs}) AS findings")
        .selectExpr("inline(findings)")
    )


def _with_audit_columns(table_name: str, df: DataFrame) -> DataFrame:
    key_cols = [column for column in _KEY_COLUMNS if column in df.columns]
    return df.select(
        "*", *named(table_name=f"'{table_name}'", has_keys=not_null(*key_cols))
    )
