"""DuckDB reference queries for the forecast jobs with their default settings."""

from statistics import NormalDist

from ratecast.plans.cohorts_sql import EXPERIMENT_CTES, covered_rate_sql
from ratecast.plans.series_sql import SERIES_CTE, resample_sql

NORMAL_QUANTILES = ", ".join(
    f"mean + std_error * {NormalDist().inv_cdf(percentile / 100):.17e} AS q{percentile}"
    for percentile in range(10, 100, 10)
)


def _forecast_dates_sql(table: str) -> str:
    return f"""(
    SELECT item_id, last_day + step AS ts, step
    FROM (SELECT item_id, max(ts) AS last_day, unnest(range(1, 11))::INT AS step FROM {table} GROUP BY item_id))"""


def baseline_forecasts_sql(table: str) -> str:
    """Build a subquery for the naive, average and drift forecasts of column ``y``, with standard errors."""
    return f"""(
    SELECT unnest(['naive', 'average', 'drift']) AS model_name, item_id, ts, step,
        unnest([y_last, y_mean, if(n = 1, y_last, y_last + step * (y_last - y_first) / (n - 1))]) AS mean,
        coalesce(
            unnest([s * sqrt(step), sd * sqrt(1 + 1 / n), s * sqrt(step * (1 + step / nullif(n - 1, 0)))]), 0
        ) AS std_error
    FROM {_forecast_dates_sql(table)} JOIN (
        SELECT item_id, count(*) AS n, arg_min(y, ts) AS y_first, arg_max(y, ts) AS y_last, avg(y) AS y_mean,
            stddev_samp(y) AS sd, stddev_samp(change) AS s
        FROM (SELECT *, y - lag(y) OVER (PARTITION BY item_id ORDER BY ts) AS change FROM {table}) GROUP BY item_id
    ) USING (item_id))"""


def _exp_smoothing_sql(table: str, grid_divisions: int) -> str:
    """Build a subquery for each item's best alpha (a multiple of 1/grid_divisions), final level and SSE."""
    return f"""(
    WITH trials AS (
        SELECT item_id, len(ys) AS n, alpha,
            list_reduce(
                list_transform(ys, lambda y: [y, 0::DOUBLE]),
                lambda state, day: [state[1] + alpha * (day[1] - state[1]), state[2] + (day[1] - state[1]) ** 2]
            ) AS result
        FROM (
            SELECT item_id, list(y ORDER BY ts) AS ys, unnest(range(1, {grid_divisions})) / {grid_divisions} AS alpha
            FROM {table} GROUP BY item_id
        )
    )
    SELECT item_id, n, min(alpha) AS alpha, arg_min(result[1], alpha) AS level, arg_min(result[2], alpha) AS sse
    FROM (FROM trials QUALIFY result[2] <= (1 + 1e-9) * min(result[2]) OVER (PARTITION BY item_id))
    GROUP BY item_id, n)"""


ZERO_SHOT_FORECAST = f"""
WITH {SERIES_CTE},
candidates AS (
    SELECT item_id, f.ts, step, y, dayofweek(s.ts) = dayofweek(f.ts) AS same_weekday,
        bool_or(same_weekday) OVER (PARTITION BY item_id, step) AS weekday_seen,
        row_number() OVER (PARTITION BY item_id, step, same_weekday ORDER BY s.ts DESC) AS recency
    FROM {_forecast_dates_sql("series")} f JOIN series s USING (item_id)
)
SELECT item_id, ts, step, count(*) AS n_basis, avg(y) AS mean, stddev_samp(y) AS spread
FROM candidates WHERE NOT weekday_seen OR (same_weekday AND recency <= 4) GROUP BY ALL"""

BASELINE_QUANTILE_FORECAST = f"WITH {SERIES_CTE} SELECT *, {NORMAL_QUANTILES} FROM {baseline_forecasts_sql('series')}"

SEASONAL_NAIVE_FORECAST = f"""
WITH {SERIES_CTE},
sources AS (
    SELECT item_id, f.ts, step, coalesce(max(s.ts) FILTER ((f.ts - s.ts) % 7 = 0), max(s.ts)) AS source_day
    FROM {_forecast_dates_sql("series")} f JOIN series s USING (item_id) GROUP BY ALL
),
spreads AS (
    SELECT a.item_id, stddev_samp(a.y - b.y) AS s
    FROM series a JOIN series b ON a.item_id = b.item_id AND a.ts = b.ts + 7 GROUP BY ALL
)
SELECT f.*, y AS mean, coalesce(s, 0) * if(step > 7, sqrt(2), 1) AS std_error, {NORMAL_QUANTILES}
FROM sources f LEFT JOIN spreads USING (item_id) JOIN series ON series.item_id = f.item_id AND series.ts = source_day"""

CONFIGURED_COLUMNS_FORECAST = f"""
WITH shipments AS (
    SELECT l_suppkey AS item_id, l_shipdate AS ts, l_quantity AS y FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity)
),
items AS (
    SELECT item_id, max(period_start) AS last_week, count(*) AS n_weeks, avg(trip_per_user) AS mean,
        {NormalDist().inv_cdf(0.9):.17e} * coalesce(stddev_samp(trip_per_user), 0) * sqrt(1 + 1 / n_weeks) AS margin,
        unnest(range(1, 8))::INT AS step
    FROM {resample_sql("shipments", "week")} GROUP BY item_id
)
SELECT item_id::VARCHAR AS l_suppkey, last_week + 7 * step AS l_shipdate, step, n_weeks, mean,
    mean - margin AS q10, mean + margin AS q90
FROM items"""

MARKET_RATE_FORECAST = f"""
WITH {EXPERIMENT_CTES},
recent AS (
    FROM ({covered_rate_sql("market_members", "market_id")})
    QUALIFY row_number() OVER (PARTITION BY market_id, dayofweek(ts) ORDER BY ts DESC) <= 4
),
future AS (
    SELECT market_id, DATE '2026-02-15' + unnest(range(1, 11))::INT AS ts FROM market_members GROUP BY market_id
)
SELECT f.market_id, f.ts, count(trip_per_user) AS n_basis, avg(trip_per_user) AS mean
FROM future f LEFT JOIN recent r ON r.market_id = f.market_id AND dayofweek(r.ts) = dayofweek(f.ts)
GROUP BY ALL"""

STORED_MODEL_FORECAST = f"""
WITH {SERIES_CTE},
lines AS (
    SELECT item_id, count(*) AS n_train, if(n_train = 1, 0, regr_slope(y, t)) AS slope,
        avg(y) AS y_mean, avg(t) AS t_mean
    FROM (SELECT *, ts - DATE '2025-01-01' AS t FROM series) GROUP BY item_id
)
SELECT item_id, ts, step, n_train, slope, y_mean + slope * (ts - DATE '2025-01-01' - t_mean) AS mean
FROM {_forecast_dates_sql("series")} JOIN lines USING (item_id)"""

COVARIATE_REGRESSION_FORECAST = f"""
WITH days AS (
    SELECT item_id, ts, avg(trip_per_user) AS y, avg(promo_depth) AS p, avg(fare_index) AS f FROM daily_series
    WHERE item_id IS NOT NULL AND ts IS NOT NULL
        AND isfinite(trip_per_user) AND isfinite(promo_depth) AND isfinite(fare_index)
    GROUP BY ALL
),
fits AS (
    SELECT item_id, avg(y) AS y_mean, avg(p) AS p_mean, avg(f) AS f_mean,
        nullif(var_pop(p) * var_pop(f) - covar_pop(p, f) ** 2, 0) AS determinant,
        CASE WHEN min(p) = max(p) THEN 0 WHEN min(f) = max(f) THEN regr_slope(y, p)
            ELSE (covar_pop(y, p) * var_pop(f) - covar_pop(y, f) * covar_pop(p, f)) / determinant END AS promo_coef,
        CASE WHEN min(f) = max(f) THEN 0 WHEN min(p) = max(p) THEN regr_slope(y, f)
            ELSE (covar_pop(y, f) * var_pop(p) - covar_pop(y, p) * covar_pop(p, f)) / determinant END AS fare_coef
    FROM days GROUP BY item_id
    HAVING count(*) >= 30 AND (min(p) = max(p) OR min(f) = max(f) OR determinant > 1e-10 * var_pop(p) * var_pop(f))
),
plans AS (
    FROM covariate_plan WHERE isfinite(promo_depth) AND isfinite(fare_index)
    QUALIFY row_number() OVER (PARTITION BY item_id, ts ORDER BY planned_at DESC, promo_depth DESC, fare_index DESC) = 1
)
SELECT item_id, ts, step, promo_coef, fare_coef, planned_at IS NOT NULL AS has_plan,
    y_mean + promo_coef * (promo_depth - p_mean) + fare_coef * (fare_index - f_mean) AS mean
FROM {_forecast_dates_sql("days")} JOIN fits USING (item_id) LEFT JOIN plans USING (item_id, ts)"""

EXP_SMOOTHING_FORECAST = f"""
WITH {SERIES_CTE}
SELECT item_id, ts, step, alpha, sse, level AS mean,
    if(n = 1, 0, sqrt(sse / (n - 1) * (1 + (step - 1) * alpha ** 2))) AS std_error
FROM {_forecast_dates_sql("series")} JOIN {_exp_smoothing_sql("series", 20)} USING (item_id)"""

THETA_FORECAST = f"""
WITH {SERIES_CTE},
offsets AS (
    SELECT item_id, dayofweek(ts) AS weekday, avg(y) - max(overall) AS shift
    FROM (SELECT *, avg(y) OVER (PARTITION BY item_id) AS overall FROM series WHERE n >= 28) GROUP BY ALL
),
adjusted AS (
    SELECT s.item_id, ts, pos, y - coalesce(shift, 0) AS y
    FROM series s LEFT JOIN offsets o ON o.item_id = s.item_id AND weekday = dayofweek(ts)
),
slopes AS (SELECT item_id, if(count(*) = 1, 0, regr_slope(y, pos)) AS slope FROM adjusted GROUP BY ALL)
SELECT f.*, alpha, slope, level + slope / 2 * (step - 1 + (1 - (1 - alpha) ** n) / alpha) + coalesce(shift, 0) AS mean
FROM {_forecast_dates_sql("series")} f JOIN {_exp_smoothing_sql("adjusted", 10)} USING (item_id) JOIN slopes USING (item_id)
LEFT JOIN offsets o ON o.item_id = f.item_id AND weekday = dayofweek(ts)"""
