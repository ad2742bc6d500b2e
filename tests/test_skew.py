"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from ratecast import CohortSettings
from ratecast.operators.joins import fits_broadcast, lookup_join
from ratecast.operators.ranking import with_row_position
from ratecast.plans.cohorts import control_series, market_daily_rate
from ratecast.plans.inputs import ExperimentData
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import CONTROL, day, write_tables

N_ROWS = 24_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: two thirds of the rows have key 0, and half of those are identical."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 < 2 THEN 0 ELSE id % 1000 END AS key",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 50 = 1 THEN NULL ELSE hash(id) % 100 END AS amount",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1200).selectExpr("id % 600 AS key", "id % 7 AS bound")


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, no_broadcast, how):
    facts = facts.withColumn("key", F.expr("nullif(key, 2)"))
    unsalted_df = facts.join(
        lookup.withColumnRenamed("key", "other"),
        F.expr("key = other AND amount > bound"),
        how,
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how, condition="amount > bound"),
        unsalted_df.drop("other"),
    )


def test_salting_distributes_hot_key_across_partitions(
    facts, lookup, no_broadcast, fixed_partitions
):
    assert largest_partition_share(facts.join(lookup, "key", "left")) > 0.66
    assert largest_partition_share(lookup_join(facts, lookup, ["key"], "left")) < 0.4


def test_market_daily_rate_avoids_trip_market_fan_out_for_hot_key(spark, tmp_path):
    size = 30_000
    source = write_tables(
        tmp_path,
        trips=[(trip, 1, day(0)) for trip in range(size)]
        + [(0, 2, day(0)), (size, 2, day(0))],
        assignments=[(1, day(0), CONTROL, market) for market in range(size)]
        + [(2, day(0), CONTROL, 0)],
        eligible_users=[(1, day(0)), (2, day(0))],
        test_trips=[],
    )
    counts_df = (
        market_daily_rate(spark, source).groupBy("user_count", "trip_count").count()
    )
    assert collect_sorted_rows(counts_df) == [(1, size, size - 1), (2, size + 1, 1)]


def test_fits_broadcast_respects_size_threshold(spark, lookup):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**10))


def test_sliced_row_numbering_matches_window_function(facts):
    sliced_df = with_row_position(facts, ["key"], ["amount"], group_rows_per_task=100)
    assert_same_rows(
        sliced_df,
        with_row_position(facts, ["key"], ["amount"], group_rows_per_task=N_ROWS),
    )


def test_row_numbering_distributes_duplicates_across_partitions(
    facts, fixed_partitions
):
    assert (
        largest_partition_share(
            with_row_position(facts, ["key"], ["amount"], group_rows_per_task=100)
        )
        < 0.3
    )


def test_daily_rate_scans_trips_once_for_hot_keys_and_once_for_result(
    spark, odd_tables, no_broadcast, monkeypatch
):
    df_class = type(spark.range(0))
    original_freq_items = df_class.freqItems
    calls = []

    def spy_freq_items(df, *args):
        calls.append(df.columns)
        return original_freq_items(df, *args)

    monkeypatch.setattr(df_class, "freqItems", spy_freq_items)
    series_df = control_series(ExperimentData(spark, odd_tables, CohortSettings()))
    plan = series_df._jdf.queryExecution().executedPlan().toString()
    assert len(calls) == 1
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "FileScan" in line and "trip_date" in line
            ]
        )
        == 1
    )
