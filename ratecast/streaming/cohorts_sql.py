"""DuckDB reference queries for the cohort streams' output once all input is processed."""

from ratecast.plans.cohorts_sql import EXPERIMENT_CTES

STREAM_CONTROL_DAILY_RATE = f"WITH {EXPERIMENT_CTES} FROM control_rate"

STREAM_COHORT_SIZES = f"""
WITH {EXPERIMENT_CTES}
SELECT experiment_date, treatment, count(*) AS user_count FROM arm_members GROUP BY ALL"""

STREAM_TRIP_INGEST = """
SELECT trip_id, user_id, trip_date, rider_note, loaded_at, min(loaded_at) OVER (PARTITION BY trip_id) AS first_loaded_at
FROM trips WHERE trip_id IS NOT NULL AND trip_id NOT IN (FROM test_trips)
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY loaded_at DESC, trip_date DESC NULLS LAST, user_id DESC NULLS LAST, rider_note DESC NULLS LAST
) = 1"""

INCREMENTAL_DAILY_RATE = f"""
WITH {EXPERIMENT_CTES},
arrivals AS (SELECT trip_date AS ts, trip_id, min(loaded_at) AS arrived FROM credited GROUP BY ALL)
FROM control_rate JOIN (
    SELECT ts, max(CASE WHEN arrived < '2025-12-01' THEN 1 WHEN arrived < '2026-02-01' THEN 2 ELSE 3 END) AS last_load
    FROM arrivals GROUP BY ts
) USING (ts)"""
