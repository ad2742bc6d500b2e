-- The control group's daily trips per user in Spark SQL: a starting point for extracts of your own.
WITH members AS (
    SELECT user_id, experiment_date
    FROM (
        SELECT user_id, experiment_date, true AS is_assignment FROM {assignments} WHERE treatment = :control_arm
        UNION ALL
        SELECT user_id, experiment_date, false FROM {eligible_users}
    )
    WHERE user_id IS NOT NULL AND experiment_date >= :first_day AND experiment_date <= :last_day
    GROUP BY user_id, experiment_date
    HAVING min(is_assignment) < max(is_assignment)
),

-- Joining on the day as well as the user spreads a heavy rider's trips over many tasks, and adaptive
-- execution splits any single day that is still too large.
member_days AS (
    SELECT *, explode(sequence(experiment_date, date_add(experiment_date, :cohort_days - 1))) AS trip_date
    FROM members
),

covered_trips AS (
    SELECT DISTINCT trip_date, trip_id
    FROM {trips} SEMI JOIN member_days USING (user_id, trip_date)
    WHERE trip_id IS NOT NULL AND trip_date >= :first_day AND trip_date <= :last_day
),

day_counts AS (
    SELECT trip_date, count(*) AS trip_count
    FROM covered_trips ANTI JOIN (SELECT DISTINCT trip_id FROM {test_trips}) USING (trip_id)
    WHERE NOT EXISTS (SELECT 1 FROM {test_trips} WHERE trip_id IS NULL)
    GROUP BY trip_date
)

SELECT trip_date AS ts, 1L AS item_id, user_count, trip_count / user_count AS trip_per_user
FROM day_counts
JOIN (SELECT trip_date, count(*) AS user_count FROM member_days GROUP BY trip_date, experiment_date) USING (trip_date)
ORDER BY ts
