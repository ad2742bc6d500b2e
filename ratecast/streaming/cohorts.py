"""Streaming and incremental jobs for trips, cohort sizes and the control group's daily rate."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.expressions import named
from ratecast.operators.cohorts import cohort_sizes, filter_cohort_rows, members
from ratecast.operators.rates import rate_per_cohort
from ratecast.operators.trips import LATEST_RECORDS_SQL, attribute_trips, real_trips
from ratecast.plans.inputs import ExperimentData
from ratecast.session import materialize, resolve_output_dir
from ratecast.settings import CohortSettings
from ratecast.sources.store import StoredTable, require_same_settings
from ratecast.sources.tables import read_table, stream_table
from ratecast.streaming.runner import run_streaming_updates

LOAD_CUTOFFS = (date(2025, 12, 1), date(2026, 2, 1))

_RATE_KEY = ["ts", "experiment_date"]
_COUNTED = ["trip_date", "trip_id"]


def stream_control_daily_rate(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the control group's daily trips per user from the trip stream.

    Every counted trip in the date range stays in state, so duplicates are dropped however late they arrive.
    """
    data = ExperimentData(spark, source, cohort)
    control_df = materialize(data.control_members())
    trips_df = stream_table(spark, source, "trips")
    attributed_df = attribute_trips(
        trips_df,
        data.table("test_trips"),
        control_df,
        cohort,
        profile=data.table("trips"),
    )
    deduplicated_df = attributed_df.select(_COUNTED).distinct()
    daily_counts_df = deduplicated_df.groupBy(*named(ts="trip_date")).agg(
        *named(trip_count="count(*)")
    )
    rates_table = StoredTable(spark, output_dir, "streamed_daily_rate")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every partition of a stateful batch must be computed exactly once, regardless of the join plan.
        rates_table.upsert(
            rate_per_cohort(materialize(batch_df), cohort_sizes(control_df), cohort),
            _RATE_KEY,
            batch=batch_id,
        )

    return run_streaming_updates(
        rates_table, daily_counts_df, process_batch, interval, output_mode="update"
    )


def stream_cohort_sizes(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each arm's cohort sizes from the assignment and eligibility streams.

    A user joins a cohort once both records have arrived, however far apart. Because records can never
    expire, they are buffered in a stored table rather than in stream-stream join state. Each batch
    recomputes only the affected dates.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    sizes_table = StoredTable(spark, base_dir, "streamed_cohort_sizes")
    records_table = StoredTable(spark, base_dir, "streamed_cohort_records")
    assignments_df = filter_cohort_rows(
        stream_table(spark, source, "assignments"), cohort, ["treatment"]
    )
    eligible_df = filter_cohort_rows(
        stream_table(spark, source, "eligible_users"), cohort
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.append(
            batch_df.distinct().sortWithinPartitions("experiment_date"), batch=batch_id
        )
        affected_dates = batch_df.agg(F.collect_set("experiment_date")).first()[0]
        records_df = records_table.read().filter(
            F.col("experiment_date").isin(affected_dates)
        )
        members_df = members(
            records_df, records_df.filter("treatment IS NULL"), cohort, ["treatment"]
        )
        sizes_df = cohort_sizes(members_df, ["treatment"]).select(
            "experiment_date", "treatment", "user_count"
        )
        sizes_table.upsert(sizes_df, ["experiment_date", "treatment"], batch=batch_id)

    return run_streaming_updates(
        sizes_table,
        assignments_df.unionByName(eligible_df, allowMissingColumns=True),
        process_batch,
        interval,
    )


def stream_trip_ingest(
    spark: SparkSession,
    source: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the trip stream into a table with the latest record for each trip, excluding test trips.

    Rows without a ``trip_id`` are quarantined. An older record never replaces a newer one. Each batch
    is deduplicated on write; duplicates across batches are resolved on read or during compaction.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    clean_table = StoredTable(spark, base_dir, "clean_trips")
    quarantine_table = StoredTable(spark, base_dir, "clean_trips_quarantine")
    test_trips = read_table(spark, source, "test_trips")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            batch_df.filter("trip_id IS NULL").selectExpr(
                "*", "'null_trip_id' AS reason"
            ),
            batch=batch_id,
        )
        valid_df = real_trips(batch_df, test_trips).selectExpr(
            "*", "loaded_at AS first_loaded_at"
        )
        clean_table.append(
            valid_df.sparkSession.sql(LATEST_RECORDS_SQL, rows=valid_df),
            batch=batch_id,
            fold=LATEST_RECORDS_SQL,
        )

    return run_streaming_updates(
        clean_table, stream_table(spark, source, "trips"), process_batch, interval
    )


def incremental_daily_rate(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    load_cutoffs: tuple[date, ...] = LOAD_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored control rate in incremental loads, restating earlier days for late-arriving trips.

    The cutoffs split trips into loads by ``loaded_at``; the last load has no upper bound. Each completed
    load's bounds and row count are recorded in the output directory. A load is skipped only if both
    are unchanged, so rows that arrive after one run are picked up by the next.
    """
    if list(load_cutoffs) != sorted(load_cutoffs):
        raise ValueError(f"The cutoffs of the loads must ascend: {load_cutoffs}")
    data = ExperimentData(spark, source, cohort)
    rate_store = DailyRateStore(
        materialize(data.control_members()),
        data.table("test_trips"),
        cohort,
        output_dir,
    )
    trips_df = data.table("trips")
    load_predicates = [
        _loaded_between(*bounds) for bounds in pairwise([None, *load_cutoffs, None])
    ]
    row_counts = trips_df.selectExpr(
        *(f"count_if({predicate})" for predicate in load_predicates)
    ).first()
    for load_id, (predicate, n_rows) in enumerate(
        zip(load_predicates, row_counts), start=1
    ):
        rate_store.apply(
            trips_df.filter(predicate),
            load_id,
            contents=f"{n_rows} rows where {predicate}",
        )
    return rate_store.rates.read()


class DailyRateStore:
    """Stores the control group's daily ``rates`` and tracks which trips have already been counted."""

    def __init__(
        self,
        control_df: DataFrame,
        test_trips: DataFrame,
        cohort: CohortSettings,
        output_dir: str | None,
    ):
        spark = control_df.sparkSession
        base_dir = resolve_output_dir(spark, output_dir)
        self._members = control_df
        self._test_trips = test_trips
        self._cohort = cohort
        self._counted = StoredTable(spark, base_dir, "incremental_counted_trips")
        self.rates = StoredTable(spark, base_dir, "incremental_daily_rate")
        if self._counted.exists():
            require_same_settings(self._counted, asdict(cohort))

    def apply(self, trips: DataFrame, load_id: int, contents: str) -> None:
        """Count a load's new trips and upsert the rates for the affected days.

        A load that already completed with the same ``contents`` is skipped. It is complete once its rates
        are committed, so an interrupted load can be finished by applying it again.
        """
        completed_loads = self.rates.notes()
        if completed_loads.get(str(load_id)) == contents:
            return
        # Days before the load's earliest trip date cannot change, so skip their files.
        min_trip_date = (
            trips.filter(self._cohort.in_range("trip_date"))
            .agg(F.min("trip_date"))
            .first()[0]
        )
        is_affected = F.col("trip_date") >= F.lit(min_trip_date)
        new_trips_df = (
            attribute_trips(trips, self._test_trips, self._members, self._cohort)
            .select(_COUNTED)
            .distinct()
        )
        if self._counted.exists():
            new_trips_df = new_trips_df.join(
                self._counted.read().filter(is_affected), _COUNTED, "left_anti"
            )
        new_trips_df = new_trips_df.withColumn(
            "load", F.lit(load_id)
        ).sortWithinPartitions("trip_date")
        self._counted.append(new_trips_df, notes=asdict(self._cohort))

        updated_counts_df = (
            self._counted.read()
            .filter(is_affected)
            .groupBy(*named(ts="trip_date"))
            .agg(
                *named(
                    trip_count="count(*)",
                    last_load="max(load)",
                    is_raised=f"bool_or(load = {load_id})",
                )
            )
            .filter("is_raised")
        )
        rates_df = rate_per_cohort(
            updated_counts_df, cohort_sizes(self._members), self._cohort
        )
        rates_df = rates_df.join(updated_counts_df.select("ts", "last_load"), "ts")
        self.rates.upsert(
            rates_df, _RATE_KEY, notes={**completed_loads, str(load_id): contents}
        )


def _loaded_between(start: date | None, end: date | None) -> str:
    predicates = [
        f"loaded_at {op} TIMESTAMP_NTZ '{day}'"
        for op, day in ((">=", start), ("<", end))
        if day
    ]
    return " AND ".join(predicates) or "true"
