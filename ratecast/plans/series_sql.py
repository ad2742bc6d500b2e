"""DuckDB reference queries for the series jobs with their default settings."""

SERIES_CTE = """
series AS (
    SELECT item_id, ts, avg(trip_per_user) AS y, count(*) AS n_rows,
        row_number() OVER (PARTITION BY item_id ORDER BY ts) AS pos, count(*) OVER (PARTITION BY item_id) AS n
    FROM daily_series WHERE item_id IS NOT NULL AND ts IS NOT NULL AND isfinite(trip_per_user)
    GROUP BY item_id, ts
)"""

DELIVERY_CTES = r"""
deliveries AS (
    SELECT DISTINCT delivery_id, item_id, user_count, received_at,
        CASE WHEN regexp_full_match(trim(ts_text, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(trim(ts_text, ' ') AS TIMESTAMP) END AS moment,
        CASE WHEN isfinite(trip_per_user) THEN trip_per_user END AS y
    FROM series_feed
),
winners AS (
    SELECT item_id, moment::DATE AS ts, y, delivery_id FROM deliveries
    WHERE item_id IS NOT NULL AND moment IS NOT NULL AND y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id, moment::DATE ORDER BY received_at DESC, delivery_id DESC) = 1
)"""

BASELINE_CTES = f"""
{SERIES_CTE},
listed AS (SELECT DISTINCT holiday_date AS ts, holiday_name FROM holidays WHERE region_code = 'TW'),
dated AS (SELECT *, ts - DATE '2025-01-01' AS t, dayofweek(ts) AS weekday FROM series),
ordinary AS (FROM dated ANTI JOIN listed USING (ts)),
lines AS (
    SELECT item_id, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM ordinary
    GROUP BY ALL HAVING count(*) >= 14
),
offsets AS (
    SELECT item_id, weekday, avg(y - intercept - slope * t) AS weekly FROM ordinary JOIN lines USING (item_id)
    GROUP BY ALL
),
baselines AS (
    SELECT item_id, ts, y, intercept + slope * t AS trend, coalesce(weekly, 0) AS weekly
    FROM dated JOIN lines USING (item_id) LEFT JOIN offsets USING (item_id, weekday)
),
effects AS (
    SELECT item_id, holiday_name, count(*) AS n_days, avg(trend + weekly) AS baseline, avg(y) - baseline AS effect
    FROM baselines JOIN listed USING (ts) GROUP BY item_id, holiday_name
)"""

CALENDAR_SUMMARY = """
SELECT min(ts) AS first_day, max(ts) AS last_day, coalesce(last_day - first_day + 1, 0) AS n_expected,
    count(*) AS n_rows, count(DISTINCT ts) AS n_distinct, n_expected - n_distinct AS n_missing
FROM daily_series"""

MISSING_DATES_CHECK = f"""
WITH summary AS ({CALENDAR_SUMMARY}),
calendar AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS ts, * FROM summary)
SELECT strftime(ts, '%Y-%m-%d') AS missing_day, * EXCLUDE (ts) FROM calendar ANTI JOIN daily_series USING (ts)"""

SERIES_COVERAGE_PROFILE = """
SELECT item_id, count(*) AS n_rows, min(ts) AS first_day, max(ts) AS last_day,
    coalesce(last_day - first_day + 1, 0) AS n_expected, count(DISTINCT ts) AS n_distinct,
    n_expected - n_distinct AS n_missing, count(DISTINCT ts) FILTER (copies > 1) AS n_repeated_days,
    count(DISTINCT ts) FILTER (isfinite(trip_per_user)) AS n_usable_days
FROM (SELECT *, count(*) OVER (PARTITION BY item_id, ts) AS copies FROM daily_series WHERE item_id IS NOT NULL)
GROUP BY item_id"""

SERIES_GAP_RUNS = """
WITH gaps AS (
    SELECT item_id, ts + 1 AS gap_start, lead(ts) OVER (PARTITION BY item_id ORDER BY ts) - 1 AS gap_end
    FROM (SELECT DISTINCT item_id, ts FROM daily_series WHERE item_id IS NOT NULL AND ts IS NOT NULL)
    QUALIFY gap_start <= gap_end
)
SELECT item_id, gap_start, gap_end, gap_end - gap_start + 1 AS n_days, n_days - count(ts) AS n_outage_days
FROM gaps LEFT JOIN (SELECT DISTINCT ts FROM daily_series) ON ts BETWEEN gap_start AND gap_end
GROUP BY item_id, gap_start, gap_end"""

REGULARIZE_DAILY = f"""
WITH {SERIES_CTE},
grid AS (SELECT item_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 DAY))::DATE AS ts FROM series GROUP BY 1)
SELECT g.item_id, g.ts, y AS trip_per_user, if(g.ts = s.ts, n_rows, 0) AS n_rows, g.ts > s.ts AS is_filled,
    (g.ts - s.ts)::INT AS days_stale
FROM grid g ASOF JOIN series s ON g.item_id = s.item_id AND g.ts >= s.ts"""


def resample_sql(table: str, unit: str) -> str:
    """Build a subquery for each item's weekly or monthly mean of ``y``, forward-filling missing periods."""
    return f"""(
    WITH periods AS (
        SELECT item_id, date_trunc('{unit}', ts)::DATE AS start, count(*) AS n, avg(y) AS y FROM {table} GROUP BY ALL
    ),
    grid AS (
        SELECT item_id, unnest(generate_series(min(start), max(start), INTERVAL 1 {unit}))::DATE AS start
        FROM periods GROUP BY 1
    )
    SELECT g.item_id, '{unit}' AS freq, g.start AS period_start, if(g.start = p.start, n, 0) AS n_days,
        y AS trip_per_user, g.start > p.start AS is_filled
    FROM grid g ASOF JOIN periods p ON g.item_id = p.item_id AND g.start >= p.start)"""


RESAMPLE_WEEK_MONTH = f"WITH {SERIES_CTE} FROM {resample_sql('series', 'week')} UNION ALL FROM {resample_sql('series', 'month')}"

SERIES_FEED_LOAD = f"""
WITH {DELIVERY_CTES}
SELECT delivery_id, item_id::VARCHAR AS item_id, moment AS ts, user_count, y AS trip_per_user,
    CASE WHEN item_id IS NULL THEN 'null_item' WHEN moment IS NULL THEN 'bad_time' WHEN y IS NULL THEN 'bad_value'
        ELSE 'ok' END AS status
FROM deliveries"""

SERIES_UPSERT = f"""
WITH {SERIES_CTE}, {DELIVERY_CTES}
SELECT item_id, ts, coalesce(w.y, s.y) AS trip_per_user, delivery_id,
    CASE WHEN w.y IS NULL THEN 'kept' WHEN s.y IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM series s FULL JOIN winners w USING (item_id, ts)"""

SERIES_AUTOCORRELATION = f"""
WITH {SERIES_CTE},
centered AS (SELECT item_id, ts, y, y - avg(y) OVER (PARTITION BY item_id) AS e FROM series)
SELECT a.item_id, lag_days, count(b.e) AS n_pairs,
    CASE WHEN min(a.y) < max(a.y) THEN sum(a.e * b.e) / sum(a.e * a.e) END AS acf
FROM (SELECT *, unnest(range(1, 15))::INT AS lag_days FROM centered) a
LEFT JOIN centered b ON a.item_id = b.item_id AND b.ts = a.ts + lag_days
GROUP BY ALL"""


def _kpss_sql(table: str) -> str:
    return f"""(
    WITH centered AS (
        SELECT item_id, pos, y, y - avg(y) OVER (PARTITION BY item_id) AS e, count(*) OVER (PARTITION BY item_id) AS n
        FROM {table}
    ),
    lagged AS (
        SELECT *, unnest(range(0, lags + 1)) AS k FROM (SELECT *, floor(3 * sqrt(n) / 13)::INT AS lags FROM centered)
    ),
    variances AS (
        SELECT a.item_id, sum(if(k = 0, 1, 2 * (1 - k / (lags + 1))) * a.e * b.e / a.n) AS v
        FROM lagged a JOIN centered b ON a.item_id = b.item_id AND b.pos = a.pos + k GROUP BY ALL
    )
    SELECT item_id, if(min(y) = max(y), 0, sum(s * s) / (count(*) * count(*) * max(v))) AS kpss
    FROM (SELECT *, sum(e) OVER (PARTITION BY item_id ORDER BY pos) AS s FROM centered) JOIN variances USING (item_id)
    GROUP BY ALL)"""


STATIONARITY_CHECK = f"""
WITH {SERIES_CTE},
levels AS (SELECT item_id, pos, y FROM series WHERE n >= 10),
changes AS (
    SELECT item_id, pos, y - lag(y) OVER (PARTITION BY item_id ORDER BY pos) AS y FROM levels QUALIFY pos > 1
)
SELECT item_id, n AS n_days, l.kpss AS kpss_level, d.kpss AS kpss_diff,
    CASE WHEN n < 10 THEN NULL WHEN l.kpss <= 0.463 THEN 0 WHEN d.kpss <= 0.463 THEN 1 ELSE 2 END AS diff_order
FROM series LEFT JOIN {_kpss_sql("levels")} l USING (item_id) LEFT JOIN {_kpss_sql("changes")} d USING (item_id)
WHERE pos = 1"""

HOLIDAY_EFFECTS = f"WITH {BASELINE_CTES} FROM effects"

TREND_WEEKLY_DECOMPOSITION = f"""
WITH {BASELINE_CTES}
SELECT item_id, ts, y AS trip_per_user, trend, weekly, coalesce(avg(effect), 0) AS holiday,
    y - trend - weekly - holiday AS remainder
FROM baselines LEFT JOIN listed USING (ts) LEFT JOIN effects USING (item_id, holiday_name)
GROUP BY item_id, ts, y, trend, weekly"""

TRAINING_INPUT_PROFILE = f"""
WITH {SERIES_CTE},
spans AS (SELECT item_id, max(ts) AS span_end FROM series WHERE (pos - 1) / greatest(n - 1, 1) <= 0.8 GROUP BY ALL),
inputs AS (
    SELECT item_id, unnest(['trip_per_user', 'user_count', 'promo_depth', 'fare_index']) AS input_name,
        unnest([trip_per_user, user_count, promo_depth, fare_index]) AS raw
    FROM daily_series JOIN spans USING (item_id) WHERE ts <= span_end
)
SELECT item_id, input_name, count(x) AS n_values, count(*) - count(x) AS null_count, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value, stddev_samp(x) AS std_value
FROM (SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x FROM inputs)
GROUP BY ALL"""

NON_HOLIDAY_CTES = f"""
{SERIES_CTE},
ordinary AS (FROM series WHERE ts NOT IN (SELECT holiday_date FROM holidays WHERE region_code = 'TW'))"""

SPIKE_DIP_CLEANING = f"""
WITH {NON_HOLIDAY_CTES},
medians AS (
    SELECT a.item_id, a.ts, median(b.y) AS expected
    FROM ordinary a JOIN ordinary b ON a.item_id = b.item_id AND abs(a.ts - b.ts) IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) >= 3
),
scaled AS (
    SELECT *, 1.4826 * median(abs(y - expected)) OVER (PARTITION BY item_id) AS scale
    FROM series LEFT JOIN medians USING (item_id, ts)
)
SELECT item_id, ts, y AS trip_per_user, expected,
    CASE WHEN scale >= 1e-12 AND abs(y - expected) > 5 * scale THEN if(y > expected, 'spike', 'dip')
        ELSE 'normal' END AS kind,
    if(kind = 'normal', y, expected) AS cleaned
FROM scaled"""

LEVEL_SHIFT_DETECTION = f"""
WITH {NON_HOLIDAY_CTES},
days AS (
    SELECT item_id, ts, y, ts - DATE '2025-01-01' AS t,
        row_number() OVER (PARTITION BY item_id ORDER BY ts) AS place, count(*) OVER (PARTITION BY item_id) AS n_days
    FROM ordinary QUALIFY n_days >= 56
),
designs AS (
    SELECT c.item_id, c.ts AS shift_day, d.y - avg(d.y) OVER like_days AS y, d.t - avg(d.t) OVER like_days AS t,
        (d.ts >= c.ts)::INT - avg((d.ts >= c.ts)::INT) OVER like_days AS s, d.y AS raw
    FROM days c JOIN days d USING (item_id) WHERE c.place > 28 AND c.n_days - c.place >= 27
    WINDOW like_days AS (PARTITION BY c.item_id, c.ts, dayofweek(d.ts))
),
moments AS (
    SELECT item_id, shift_day, sum(t * t) AS tt, sum(s * s) AS ss, sum(s * t) AS st, sum(t * y) AS ty,
        sum(s * y) AS sy, sum(y * y) AS yy, sum(raw * raw) AS squares
    FROM designs GROUP BY ALL
),
fits AS (
    SELECT item_id, shift_day, (sy * tt - ty * st) / (ss * tt - st * st) AS shift_size,
        1 - (yy - shift_size * sy - (ty - shift_size * st) / tt * ty) / (yy - ty * ty / tt) AS gain
    FROM moments WHERE ss - st * st / tt > 1e-9 AND yy - ty * ty / tt > 1e-12 * squares
),
best AS (FROM fits QUALIFY gain >= max(gain) OVER (PARTITION BY item_id) - 1e-9)
SELECT item_id, n_days, min(shift_day) AS shift_day, arg_min(shift_size, shift_day) AS shift_size,
    arg_min(gain, shift_day) AS gain
FROM (SELECT DISTINCT item_id, n_days FROM days) LEFT JOIN best USING (item_id) GROUP BY item_id, n_days"""
