"""DuckDB reference queries for the cohort jobs with default settings."""

DATE_RANGE_FILTER = "BETWEEN DATE '2025-08-18' AND DATE '2026-02-15'"

EXPERIMENT_CTES = f"""
calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2025-08-18', DATE '2026-02-15', INTERVAL 1 DAY)) AS DATE) AS ts
),
drawn AS (
    SELECT a.* FROM assignments a SEMI JOIN eligible_users USING (user_id, experiment_date)
    WHERE experiment_date {DATE_RANGE_FILTER}
),
members AS (SELECT DISTINCT user_id, experiment_date FROM drawn WHERE treatment = '不發'),
arm_members AS (SELECT DISTINCT treatment, user_id, experiment_date FROM drawn WHERE treatment IS NOT NULL),
market_members AS (
    SELECT DISTINCT market_id, user_id, experiment_date FROM drawn WHERE treatment = '不發' AND market_id IS NOT NULL
),
sizes AS (SELECT experiment_date, count(*) AS user_count FROM members GROUP BY ALL),
real_trips AS (
    SELECT * FROM trips
    WHERE trip_date {DATE_RANGE_FILTER} AND trip_id IS NOT NULL AND trip_id NOT IN (FROM test_trips)
),
credited AS (
    SELECT t.*, m.experiment_date FROM real_trips t
    JOIN members m ON t.user_id = m.user_id AND t.trip_date - m.experiment_date BETWEEN 0 AND 6
),
control_rate AS (
    SELECT ts, experiment_date, user_count, trip_count, trip_count / user_count AS trip_per_user
    FROM (SELECT trip_date AS ts, count(DISTINCT trip_id) AS trip_count FROM credited GROUP BY ALL)
    JOIN sizes ON ts - experiment_date BETWEEN 0 AND 6
)"""


def covered_rate_sql(members_table: str, group_col: str) -> str:
    """Build a query for daily trips per user in active cohorts, grouped by ``group_col`` of ``members_table``."""
    return f"""
    SELECT m.{group_col}, ts, count(DISTINCT m.user_id) AS user_count, count(DISTINCT trip_id) AS trip_count,
        trip_count / user_count AS trip_per_user
    FROM {members_table} m
    JOIN calendar ON ts - experiment_date BETWEEN 0 AND 6
    LEFT JOIN real_trips t ON t.user_id = m.user_id AND trip_date = ts
    GROUP BY m.{group_col}, ts"""


CONTROL_DAILY_RATE = f"""
WITH {EXPERIMENT_CTES}
SELECT ts, 1::BIGINT AS item_id, user_count, trip_per_user FROM control_rate"""

SQL_EXTRACT = CONTROL_DAILY_RATE

MARKET_DAILY_RATE = f"""
WITH {EXPERIMENT_CTES},
counts AS (
    SELECT m.market_id, trip_date AS ts, count(DISTINCT trip_id) AS trip_count FROM real_trips t
    JOIN market_members m ON t.user_id = m.user_id AND trip_date - experiment_date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT c.market_id, ts, experiment_date, user_count, trip_count, trip_count / user_count AS trip_per_user
FROM counts c
JOIN (SELECT market_id, experiment_date, count(*) AS user_count FROM market_members GROUP BY ALL) s
    ON c.market_id = s.market_id AND ts - experiment_date BETWEEN 0 AND 6"""

ARM_DAILY_RATE = (
    f"WITH {EXPERIMENT_CTES} {covered_rate_sql('arm_members', 'treatment')}"
)

COHORT_SIZES_BY_ARM = f"""
WITH draws AS (
    SELECT DISTINCT user_id, experiment_date, treatment FROM assignments
    WHERE experiment_date {DATE_RANGE_FILTER} AND user_id IS NOT NULL AND treatment IS NOT NULL
),
judged AS (
    SELECT *,
        EXISTS (FROM eligible_users e WHERE e.user_id = d.user_id AND e.experiment_date = d.experiment_date) AS passed,
        EXISTS (
            FROM draws o
            WHERE o.user_id = d.user_id AND o.experiment_date = d.experiment_date AND o.treatment <> d.treatment
        ) AS contested
    FROM draws d
)
SELECT experiment_date, treatment, count(*) AS assigned_users, count(*) FILTER (passed) AS user_count,
    count(*) FILTER (passed AND contested) AS contested_users, user_count / assigned_users AS eligible_share
FROM judged GROUP BY experiment_date, treatment"""

COHORT_DAY_COVERAGE = f"""
WITH {EXPERIMENT_CTES}
SELECT ts, count(DISTINCT experiment_date) AS n_cohorts, count(user_id) AS summed_size,
    count(DISTINCT user_id) AS distinct_users, max(experiment_date) AS latest_cohort
FROM calendar LEFT JOIN members ON ts BETWEEN experiment_date AND experiment_date + 6
GROUP BY ts"""

ATTRIBUTED_TRIPS = f"""
WITH {EXPERIMENT_CTES}
SELECT *, (trip_date - experiment_date)::INT AS day_offset,
    count(*) OVER (PARTITION BY trip_id, user_id, trip_date) AS n_cohorts
FROM (SELECT DISTINCT trip_id, user_id, trip_date, experiment_date FROM credited)"""

COHORT_RESPONSE_CURVE = f"""
WITH {EXPERIMENT_CTES},
days AS (
    SELECT s.experiment_date, (ts - s.experiment_date)::INT AS day_offset, user_count,
        count(DISTINCT trip_id) FILTER (trip_date = ts) AS trip_count, count(DISTINCT user_id) AS riders_so_far
    FROM sizes s
    JOIN calendar ON ts - s.experiment_date BETWEEN 0 AND 6
    LEFT JOIN credited c ON c.experiment_date = s.experiment_date AND trip_date <= ts
    GROUP BY ALL
)
SELECT experiment_date, day_offset, user_count, trip_count, trip_count / user_count AS trip_per_user,
    sum(trip_count) OVER (PARTITION BY experiment_date ORDER BY day_offset) / user_count AS cumulative_rate,
    riders_so_far
FROM days"""

COHORT_CALENDAR_ACTIVITY = f"""
WITH {EXPERIMENT_CTES}
SELECT experiment_date, trip_date, (trip_date - experiment_date)::INT AS days_since,
    count(DISTINCT trip_id) AS trip_count, count(DISTINCT user_id) AS rider_count
FROM real_trips LEFT JOIN members USING (user_id)
GROUP BY ALL"""

TREATMENT_LIFT = f"""
WITH {EXPERIMENT_CTES},
outcomes AS (
    SELECT treatment, experiment_date, m.user_id, count(DISTINCT trip_id) AS outcome FROM arm_members m
    LEFT JOIN real_trips t ON t.user_id = m.user_id AND trip_date BETWEEN experiment_date AND experiment_date + 6
    GROUP BY ALL
),
arms AS (
    SELECT treatment, experiment_date, count(*) AS n, avg(outcome) AS mean, var_samp(outcome) AS variance,
        avg((outcome > 0)::INT) AS riding
    FROM outcomes GROUP BY ALL
)
SELECT experiment_date, a.treatment, a.n AS user_count, c.n AS control_count, a.mean AS mean_trips,
    c.mean AS control_mean, a.mean - c.mean AS lift, sqrt(a.variance / a.n + c.variance / c.n) AS std_error,
    a.riding - c.riding AS rider_share_lift
FROM arms a JOIN arms c USING (experiment_date)
WHERE a.treatment <> '不發' AND c.treatment = '不發'"""

DAILY_TRIP_COUNTS = """
SELECT trip_date, count(*) AS n_rows, count(*) - count(trip_id) AS null_id_rows,
    count(DISTINCT trip_id) FILTER (is_test) AS test_trip_count,
    count(DISTINCT trip_id) FILTER (NOT is_test) AS trip_count,
    count(DISTINCT user_id) FILTER (trip_id IS NOT NULL AND NOT is_test) AS rider_count
FROM (SELECT *, trip_id IN (FROM test_trips) AS is_test FROM trips WHERE trip_date IS NOT NULL)
GROUP BY trip_date"""

HOURLY_MARKET_SERIES = f"""
WITH busy AS (
    SELECT market_id, date_trunc('hour', started_at) AS hour_start,
        count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS riders
    FROM trips
    WHERE market_id IS NOT NULL AND trip_id IS NOT NULL AND trip_id NOT IN (FROM test_trips)
        AND started_at::DATE {DATE_RANGE_FILTER}
    GROUP BY ALL
),
hours AS (
    SELECT market_id, hour_start, coalesce(trips, 0) AS trip_count, coalesce(riders, 0) AS rider_count
    FROM (
        SELECT market_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM busy GROUP BY market_id
    ) LEFT JOIN busy USING (market_id, hour_start)
)
SELECT h.*, earlier.trip_count AS week_ago_count FROM hours h
LEFT JOIN hours earlier ON earlier.market_id = h.market_id AND earlier.hour_start = h.hour_start - INTERVAL 168 HOUR"""


def _row_checks_sql(table: str, keys: list[str]) -> str:
    return f"""
    SELECT '{table}' AS table_name, 'rows' AS check_name, count(*) AS n_found FROM {table}
    UNION ALL
    SELECT '{table}', 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}
    UNION ALL
    SELECT '{table}', 'null_keys', count(*) FROM {table} WHERE {" OR ".join(f"{key} IS NULL" for key in keys)}"""


SOURCE_QUALITY_AUDIT = f"""
{_row_checks_sql("trips", ["trip_id", "user_id", "trip_date"])}
UNION ALL {_row_checks_sql("assignments", ["user_id", "experiment_date"])}
UNION ALL {_row_checks_sql("eligible_users", ["user_id", "experiment_date"])}
UNION ALL {_row_checks_sql("test_trips", ["trip_id"])}
UNION ALL SELECT 'trips', 'conflicting_trips', count(*) FROM (
    SELECT trip_id FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL
    HAVING count(DISTINCT user_id) > 1 OR count(DISTINCT trip_date) > 1
)
UNION ALL SELECT 'assignments', 'conflicting_arms', count(*) FROM (
    SELECT user_id, experiment_date FROM assignments WHERE user_id IS NOT NULL AND experiment_date IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT treatment) > 1
)
UNION ALL SELECT 'eligible_users', 'never_assigned', count(*) FROM (
    FROM eligible_users WHERE user_id IS NOT NULL AND experiment_date IS NOT NULL
    EXCEPT SELECT user_id, experiment_date FROM assignments
)
UNION ALL SELECT 'test_trips', 'unknown_trips', count(*) FROM (FROM test_trips EXCEPT SELECT trip_id FROM trips)"""
