"""DuckDB reference queries for the evaluation jobs with default settings."""

from ratecast.plans.series_sql import SERIES_CTE

QUANTILE_PERCENTS = range(10, 100, 10)
QUANTILE_COLUMNS_SQL = ", ".join(f"q{percent}" for percent in QUANTILE_PERCENTS)
ALL_QUANTILES_FINITE = f"coalesce({' AND '.join(f'isfinite(q{percent})' for percent in QUANTILE_PERCENTS)}, false)"
QUANTILE_LOSS_EXPR = " + ".join(
    f"if(y > q{p}, {p} * (y - q{p}), {100 - p} * (q{p} - y)) / 100"
    for p in QUANTILE_PERCENTS
)
WQL = f"2 * sum({QUANTILE_LOSS_EXPR}) / 9 / sum(abs(y))"
SORTED_QUANTILES_SQL = ", ".join(
    f"sorted[{percent // 10}] AS q{percent}" for percent in QUANTILE_PERCENTS
)

SCORING_CTES = f"""
{SERIES_CTE},
forecasts AS (SELECT DISTINCT *, (ts - origin_date)::INT AS step FROM forecast_log),
matched AS (SELECT f.*, y FROM forecasts f JOIN series USING (item_id, ts)),
window_errors AS (
    SELECT model_name, window_no, count(*) AS n_scored, sqrt(avg((mean - y) ** 2)) AS rmse
    FROM matched WHERE isfinite(mean) GROUP BY ALL
),
ranking AS (
    SELECT model_name, count(*) AS n_points, count(DISTINCT item_id) AS n_items, {WQL} AS wql, -wql AS score_val,
        (row_number() OVER (ORDER BY wql, model_name))::INT AS model_rank
    FROM matched WHERE {ALL_QUANTILES_FINITE} GROUP BY model_name HAVING sum(abs(y)) > 0
)"""


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


FORECAST_LOG_VALIDATION = f"""
WITH checked AS (
    SELECT DISTINCT *,
        CASE WHEN NOT coalesce(isfinite(mean), false) THEN 'no_mean' WHEN list_count([{QUANTILE_COLUMNS_SQL}]) = 0 THEN 'point_only'
            WHEN NOT {ALL_QUANTILES_FINITE} THEN 'incomplete' WHEN list_sort([{QUANTILE_COLUMNS_SQL}]) <> [{QUANTILE_COLUMNS_SQL}] THEN 'crossed'
            ELSE 'ok' END AS status,
        CASE WHEN status IN ('ok', 'crossed') THEN list_sort([{QUANTILE_COLUMNS_SQL}]) END AS sorted
    FROM forecast_log
)
SELECT item_id, model_name, window_no, ts, status, {_finite_or_null("mean")} AS mean, {SORTED_QUANTILES_SQL} FROM checked"""

WINDOW_RMSE = f"""
WITH {SCORING_CTES}
FROM window_errors
JOIN (SELECT model_name, count(*) AS n_windows, avg(rmse) AS avg_rmse FROM window_errors GROUP BY ALL)
    USING (model_name)"""

QUANTILE_LOSS_LEADERBOARD = (
    f"WITH {SCORING_CTES} SELECT *, model_rank = 1 AS is_best FROM ranking"
)

RUN_METRICS_LOG = f"""
WITH {SCORING_CTES},
keyed AS (SELECT *, regexp_replace(model_name, '[^-A-Za-z0-9 ._:/]', '_', 'g') AS name FROM window_errors)
SELECT model_name, name || '_window_rmse' AS metric_key, window_no AS step, rmse AS metric_value FROM keyed
UNION ALL SELECT model_name, name || '_avg_rmse', 0, avg(rmse) FROM keyed GROUP BY model_name, name
UNION ALL SELECT model_name, 'ag_best_score', 0, score_val FROM ranking WHERE model_rank = 1"""

BEST_MODEL_PER_ITEM = f"""
WITH {SCORING_CTES},
field AS (
    SELECT item_id, model_name, {WQL} AS wql, count(*) AS n_points, count(*) OVER (PARTITION BY item_id) AS n_models,
        row_number() OVER (PARTITION BY item_id ORDER BY wql, model_name) AS place
    FROM matched WHERE {ALL_QUANTILES_FINITE} GROUP BY item_id, model_name HAVING sum(abs(y)) > 0
)
SELECT a.item_id, a.n_models, a.model_name, a.wql, a.n_points, b.model_name AS runner_up, b.wql AS runner_up_wql
FROM field a LEFT JOIN field b ON a.item_id = b.item_id AND b.place = 2
WHERE a.place = 1"""

QUANTILE_CALIBRATION = f"""
WITH {SCORING_CTES}
SELECT model_name, level_pct, count(*) AS n_points, count(*) FILTER (y <= q) AS n_below,
    n_below / n_points AS observed_share,
    avg(greatest(level_pct / 100 * (y - q), (level_pct / 100 - 1) * (y - q))) AS pinball_loss
FROM (SELECT model_name, y, unnest({list(QUANTILE_PERCENTS)}) AS level_pct, unnest([{QUANTILE_COLUMNS_SQL}]) AS q FROM matched)
WHERE isfinite(q) GROUP BY model_name, level_pct"""

ERROR_BY_HORIZON = f"""
WITH {SCORING_CTES}
SELECT model_name, step, count(*) AS n_scored, avg(mean - y) AS bias, avg(abs(mean - y)) AS mae,
    sqrt(avg((mean - y) ** 2)) AS rmse,
    avg((q10 <= y AND y <= q90)::INT) FILTER (isfinite(q10) AND isfinite(q90)) AS band_coverage,
    avg(q90 - q10) FILTER (isfinite(q10) AND isfinite(q90)) AS band_width
FROM matched WHERE isfinite(mean) GROUP BY ALL"""

SCALED_ERROR_METRICS = f"""
WITH {SCORING_CTES},
scales AS (
    SELECT a.item_id, avg(abs(a.y - b.y)) AS scale
    FROM series a JOIN series b ON a.item_id = b.item_id AND a.ts = b.ts + 7
    WHERE a.ts <= (SELECT min(origin_date) FROM forecast_log f WHERE f.item_id = a.item_id) GROUP BY ALL
)
SELECT model_name, item_id, count(*) AS n_scored, avg(abs(mean - y)) AS mae,
    sum(abs(mean - y)) / nullif(sum(abs(y)), 0) AS wape,
    avg(if(mean = 0 AND y = 0, 0, 2 * abs(mean - y) / (abs(mean) + abs(y)))) AS smape,
    mae / nullif(max(scale), 0) AS mase
FROM matched LEFT JOIN scales USING (item_id) WHERE isfinite(mean) GROUP BY model_name, item_id"""

RESIDUAL_QUANTILE_BANDS = f"""
WITH {SCORING_CTES},
past AS (
    SELECT model_name, step, count(*) AS n, list_sort(list(y - mean)) AS errors FROM matched
    WHERE isfinite(mean) AND window_no < (SELECT max(window_no) FROM forecast_log) GROUP BY ALL
)
SELECT model_name, item_id, ts, step, mean, coalesce(n, 0) AS n_errors,
    mean + errors[ceil(n / 10)::BIGINT] AS lower, mean + errors[ceil(9 * n / 10)::BIGINT] AS upper
FROM forecasts LEFT JOIN past USING (model_name, step)
WHERE isfinite(mean) AND window_no = (SELECT max(window_no) FROM forecast_log)"""

ENSEMBLE_FORECAST = f"""
WITH {SCORING_CTES},
weights AS (SELECT model_name, 1 / (rmse * rmse) AS weight FROM window_errors WHERE window_no = 0 AND rmse > 0),
combined AS (
    SELECT item_id, window_no, ts, count(*) AS n_models, sum(weight * mean) / sum(weight) AS mean,
        list_sort([{", ".join(f"sum(weight * q{percent}) / sum(weight)" for percent in QUANTILE_PERCENTS)}]) AS sorted
    FROM forecasts JOIN weights USING (model_name)
    WHERE window_no >= 2 AND isfinite(mean) AND {ALL_QUANTILES_FINITE} GROUP BY item_id, window_no, ts
)
SELECT * EXCLUDE (sorted), {SORTED_QUANTILES_SQL} FROM combined"""

BACKTEST_OVERLAY = f"""
WITH {SCORING_CTES},
charts AS (
    SELECT model_name, item_id, window_no, min(ts) AS forecast_start, max(ts) AS forecast_end
    FROM forecasts GROUP BY ALL
),
days AS (
    SELECT *, unnest(generate_series(forecast_start - 30, forecast_end, INTERVAL 1 DAY))::DATE AS ts FROM charts
)
SELECT model_name, item_id, window_no, ts, forecast_start, forecast_end, step IS NOT NULL AS is_forecast, y AS actual,
    {_finite_or_null("mean")} AS mean, CASE WHEN isfinite(f.q10) AND isfinite(f.q90) THEN f.q10 END AS q10,
    CASE WHEN isfinite(f.q10) AND isfinite(f.q90) THEN f.q90 END AS q90
FROM days LEFT JOIN forecasts f USING (model_name, item_id, window_no, ts) LEFT JOIN series USING (item_id, ts)
WHERE step IS NOT NULL OR y IS NOT NULL"""

FORECAST_OVERLAY = f"""
WITH {SCORING_CTES}
SELECT item_id, ts, 'forecast' AS kind, model_name, {_finite_or_null("mean")} AS trip_per_user,
    {_finite_or_null("q10")} AS q10, {_finite_or_null("q90")} AS q90
FROM forecasts JOIN ranking USING (model_name) WHERE model_rank = 1
QUALIFY window_no = max(window_no) OVER (PARTITION BY item_id)
UNION ALL SELECT item_id, ts, 'history', NULL, y, NULL, NULL FROM series"""
