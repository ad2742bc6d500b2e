"""DuckDB reference queries for the split and feature jobs with default settings."""

from ratecast.plans.series_sql import SERIES_CTE, SERIES_UPSERT

KEYED_ROWS_CTE = """
keyed AS (
    SELECT item_id, ts, CASE WHEN NOT isnan(trip_per_user) THEN trip_per_user END AS trip_per_user
    FROM daily_series WHERE item_id IS NOT NULL AND ts IS NOT NULL
)"""

FEATURE_CTES = f"""
{SERIES_CTE},
features AS (
    SELECT s.item_id, s.ts, s.y AS trip_per_user, (dayofweek(s.ts) + 1)::INT AS day_of_week,
        arg_max(p.y, p.pos) AS lag_1, arg_min(p.y, p.pos) AS lag_7,
        avg(p.y) AS rolling_mean_7, stddev_samp(p.y) AS rolling_std_7
    FROM series s JOIN series p ON s.item_id = p.item_id AND p.pos BETWEEN s.pos - 7 AND s.pos - 1
    WHERE s.pos > 7 GROUP BY ALL
),
flagged AS (SELECT *, count(*) OVER (ORDER BY ts) <= floor(0.8 * count(*) OVER ()) AS is_train FROM features)"""

TEMPORAL_SPLIT = f"""
WITH {KEYED_ROWS_CTE}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY ts, trip_per_user NULLS LAST) - 1 AS row_position,
    ts, trip_per_user, count(*) OVER (PARTITION BY item_id) AS n_rows,
    row_position < floor(n_rows * (1 - 0.1::DOUBLE)) AS is_train
FROM keyed"""

PERCENT_RANK_SPLIT = f"""
WITH {KEYED_ROWS_CTE}
SELECT *, percent_rank() OVER (PARTITION BY item_id ORDER BY ts) AS time_rank FROM keyed QUALIFY time_rank <= 0.8"""

SEQUENTIAL_HOLDOUT = """
SELECT ts, count(*) AS n_rows, (sum(count(*)) OVER (ORDER BY ts))::BIGINT AS running_rows,
    running_rows <= floor(0.8 * sum(count(*)) OVER ()) AS is_train
FROM daily_series WHERE ts IS NOT NULL GROUP BY ts"""

TRAIN_TEST_EXPORT = """
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(trip_per_user), NULL, trip_per_user) AS trip_per_user,
        if(isnan(promo_depth), NULL, promo_depth) AS promo_depth,
        if(isnan(fare_index), NULL, fare_index) AS fare_index
    )
    FROM daily_series
)
SELECT CASE WHEN item_id IS NULL OR ts IS NULL THEN 'set_aside'
    WHEN row_number() OVER (item ORDER BY ts, trip_per_user NULLS LAST, cleaned)
        <= floor(count(*) OVER item * (1 - 0.1::DOUBLE)) THEN 'train'
    ELSE 'test' END AS side, *
FROM cleaned WINDOW item AS (PARTITION BY item_id, ts IS NULL)"""

LAG_FEATURE_VIEW = f"WITH {FEATURE_CTES} FROM features"

DURABLE_FEATURE_VIEW = f"WITH merged AS ({SERIES_UPSERT}), {FEATURE_CTES.replace('daily_series', 'merged')} FROM features"


def _standardize_expr(feature: str) -> str:
    train_agg_suffix = f"({feature}) FILTER (is_train) OVER ()"
    return f"coalesce(({feature} - avg{train_agg_suffix}) / nullif(stddev_samp{train_agg_suffix}, 0), 0)"


SCALED_FEATURES = f"""
WITH {FEATURE_CTES}
SELECT item_id, ts, is_train, {_standardize_expr("lag_1")} AS scaled_lag_1, {_standardize_expr("lag_7")} AS scaled_lag_7,
    {_standardize_expr("rolling_mean_7")} AS scaled_rm_7, {_standardize_expr("rolling_std_7")} AS scaled_rs_7,
    sin(2 * 3.14159::DOUBLE * day_of_week / 7) AS sin_dow, cos(2 * 3.14159::DOUBLE * day_of_week / 7) AS cos_dow,
    trip_per_user
FROM flagged"""

CALENDAR_LAG_FEATURES = f"""
WITH {SERIES_CTE},
wanted AS (SELECT item_id, ts, y, ts - unnest(range(1, 8))::INT AS earlier FROM series),
lags AS (
    SELECT w.item_id, w.ts, w.y AS trip_per_user, arg_max(s.y, earlier) AS lag_1, arg_min(s.y, earlier) AS lag_7,
        avg(s.y) AS rolling_mean_7, stddev_samp(s.y) AS rolling_std_7,
        (count(*) FILTER (s.ts < earlier))::INT AS n_filled
    FROM wanted w ASOF JOIN series s ON w.item_id = s.item_id AND earlier >= s.ts
    GROUP BY ALL HAVING count(*) = 7
),
sizes AS (SELECT item_id, ts + 10 AS ts, avg(user_count) AS user_count_lag_10 FROM daily_series GROUP BY ALL)
SELECT *, ts IN (SELECT holiday_date FROM holidays WHERE region_code = 'TW') AS is_holiday
FROM lags LEFT JOIN sizes USING (item_id, ts)"""
