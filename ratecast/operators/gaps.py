"""Detect missing periods in a table or in its individual series.

Inputs need a ``ts`` column and, except for table-level checks, ``item_id``. A period is present if it has
any row, regardless of the target value. Output column names refer to days, the default frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.calendar import DAY, Frequency
from ratecast.functions.expressions import is_finite, named


def rows_per_period(df: DataFrame) -> DataFrame:
    """Count rows per ``ts`` as ``n_rows``, including null timestamps."""
    return df.groupBy("ts").agg(*named(n_rows="count(*)"))


def calendar_summary(period_counts: DataFrame, frequency: Frequency = DAY) -> DataFrame:
    """Return a single-row coverage summary of ``rows_per_period`` output, from its first period to its last."""
    return period_counts.agg(*named(**_coverage_expressions(frequency)))


def missing_periods(period_counts: DataFrame, frequency: Frequency = DAY) -> DataFrame:
    """Return each period missing from ``rows_per_period`` output as a string, with the ``calendar_summary`` columns."""
    summary = calendar_summary(period_counts, frequency)
    period_range = (
        f"sequence({frequency.period('first_day')}, {frequency.period('last_day')})"
    )
    return (
        summary.selectExpr("*", f"explode({period_range}) AS period")
        .join(
            period_counts.selectExpr(f"{frequency.period('ts')} AS period"),
            "period",
            "left_anti",
        )
        .selectExpr(
            f"CAST({frequency.start('period')} AS STRING) AS missing_day",
            *summary.columns,
        )
    )


def coverage_by_item(df: DataFrame, frequency: Frequency = DAY) -> DataFrame:
    """Return each item's time range and counts of expected, present, missing, duplicated and usable periods."""
    return (
        df.filter("item_id IS NOT NULL")
        .groupBy("item_id", "ts")
        .agg(*named(n_rows="count(*)", is_usable=f"any({is_finite('value')})"))
        .groupBy("item_id")
        .agg(
            *named(
                **{"n_rows": "sum(n_rows)", **_coverage_expressions(frequency)},
                n_repeated_days="count_if(ts IS NOT NULL AND n_rows > 1)",
                n_usable_days="count_if(ts IS NOT NULL AND is_usable)",
            )
        )
    )


def find_gaps(df: DataFrame, frequency: Frequency = DAY) -> DataFrame:
    """Find each item's gaps and count the outage periods (those missing for all items) in each gap."""
    observed_periods = df.filter("ts IS NOT NULL").selectExpr(
        "item_id", f"{frequency.period('ts')} AS period"
    )
    gaps = (
        observed_periods.filter("item_id IS NOT NULL")
        .distinct()
        .selectExpr(
            "item_id",
            "period AS before",
            "lead(period) OVER (PARTITION BY item_id ORDER BY period) AS after",
        )
        .filter("after - before > 1")
    )
    # Gaps and islands: over the table's distinct periods, period - row_number grows by one per outage period.
    outage_offsets = (
        observed_periods.select("period")
        .distinct()
        .selectExpr("period", "period - row_number() OVER (ORDER BY period)")
    )
    return (
        gaps.join(outage_offsets.toDF("before", "outages_before"), "before")
        .join(outage_offsets.toDF("after", "outages_after"), "after")
        .select(
            "item_id",
            *named(
                gap_start=frequency.start("before + 1"),
                gap_end=frequency.start("after - 1"),
                n_days="bigint(after - before - 1)",
                n_outage_days="bigint(outages_after - outages_before)",
            ),
        )
    )


def _coverage_expressions(frequency: Frequency) -> dict[str, str]:
    expected_count = f"bigint(coalesce({frequency.period('max(ts)')} - {frequency.period('min(ts)')} + 1, 0))"
    return {
        "first_day": "min(ts)",
        "last_day": "max(ts)",
        "n_expected": expected_count,
        "n_rows": "coalesce(sum(n_rows), 0)",
        "n_distinct": "count(ts)",
        "n_missing": f"{expected_count} - count(ts)",
    }
