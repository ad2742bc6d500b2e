"""DuckDB reference queries for the backtest jobs with their default settings."""

from ratecast.plans.evaluation_sql import WQL
from ratecast.plans.forecasts_sql import NORMAL_QUANTILES, baseline_forecasts_sql
from ratecast.plans.series_sql import SERIES_CTE


def _windows_sql(train_fraction: float, horizon: int) -> str:
    """Build CTEs that yield one row per window and item, where ``cut`` is the maximum history length."""
    return f"""
    items AS (SELECT item_id, n, floor({train_fraction} * n)::BIGINT AS n_train FROM series WHERE pos = 1),
    windows AS (
        SELECT item_id, (start_offset // 5)::INT AS window_no, start_offset::INT AS start_offset,
            n_train + start_offset AS cut
        FROM (
            SELECT *, unnest(generate_series(0, (SELECT max(n - n_train) FROM items) - {horizon}, 5)) AS start_offset
            FROM items
        )
    )"""


def backtest_sql(train_fraction: float, horizon: int) -> str:
    """Build a subquery returning each baseline's forecasts for the ``series`` table, joined to actuals."""
    return f"""(
    WITH {_windows_sql(train_fraction, horizon)},
    history AS (SELECT window_no, s.* FROM windows JOIN series s USING (item_id) WHERE pos <= cut),
    steps AS (
        SELECT *, history_end + step AS ts, dayofweek(history_end + step) AS weekday FROM (
            SELECT window_no, item_id, max(ts) AS history_end, count(*) AS n, arg_min(y, ts) AS y_first,
                arg_max(y, ts) AS y_last, avg(y) AS y_mean, unnest(generate_series(1, {horizon}))::INT AS step
            FROM history GROUP BY window_no, item_id
        )
    ),
    weekdays AS (
        SELECT window_no, item_id, dayofweek(ts) AS weekday, arg_max(y, ts) AS y_same FROM history GROUP BY ALL
    )
    SELECT unnest(['naive', 'seasonal_naive', 'average', 'drift']) AS model_name, window_no, item_id, ts, step,
        unnest([
            y_last, coalesce(y_same, y_last), y_mean,
            if(steps.n = 1, y_last, y_last + step * (y_last - y_first) / (steps.n - 1))
        ]) AS mean,
        y AS actual
    FROM steps LEFT JOIN weekdays USING (window_no, item_id, weekday) LEFT JOIN series USING (item_id, ts))"""


BACKTEST_WINDOWS = f"""
WITH {SERIES_CTE}, {_windows_sql(0.9, 10)},
days AS (
    SELECT *, max(ts) FILTER (pos <= cut) OVER (PARTITION BY window_no, item_id) AS history_end
    FROM windows JOIN series USING (item_id) WHERE pos <= cut + 10
)
SELECT window_no, item_id, start_offset, count(*) FILTER (pos <= cut) AS n_history, history_end,
    count(*) FILTER (pos > cut) AS n_future, min(ts) FILTER (pos > cut) AS future_start,
    max(ts) FILTER (pos > cut) AS future_end, count(*) FILTER (pos > cut AND ts <= history_end + 10) AS n_scorable
FROM days GROUP BY window_no, item_id, start_offset, history_end"""

BACKTEST_FUTURE_COVARIATES = f"""
WITH {SERIES_CTE}, {_windows_sql(0.9, 10)},
covariates AS (
    SELECT item_id, ts, avg(promo_depth) FILTER (isfinite(promo_depth)) AS promo_depth,
        avg(fare_index) FILTER (isfinite(fare_index)) AS fare_index
    FROM daily_series GROUP BY ALL
)
SELECT window_no, item_id, ts, (pos - cut)::INT AS step, promo_depth, fare_index
FROM windows JOIN series USING (item_id) JOIN covariates USING (item_id, ts)
WHERE pos - cut BETWEEN 1 AND 10"""

BASELINE_BACKTEST = f"WITH {SERIES_CTE} FROM {backtest_sql(0.9, 10)}"

BACKTEST_SETTINGS_COMPARISON = f"""
WITH {SERIES_CTE},
errors AS (
    SELECT setting, model_name, window_no, count(*) AS n, sqrt(avg((mean - actual) ** 2)) AS rmse
    FROM (SELECT 'default' AS setting, * FROM {backtest_sql(0.8, 7)} UNION ALL SELECT 'shipped', * FROM {backtest_sql(0.9, 10)})
    WHERE actual IS NOT NULL AND model_name <> 'drift' GROUP BY ALL
)
SELECT setting, model_name, count(*) AS n_windows, sum(n)::BIGINT AS n_scored, avg(rmse) AS avg_rmse,
    max(rmse) AS worst_rmse
FROM errors GROUP BY ALL"""

BASELINE_LEADERBOARD = f"""
WITH {SERIES_CTE},
training AS (SELECT *, pos - floor(0.9 * n) + 10 AS step FROM series WHERE floor(0.9 * n) >= 13),
history AS (SELECT item_id, ts, y FROM training WHERE step <= 0),
forecasts AS (SELECT *, {NORMAL_QUANTILES} FROM {baseline_forecasts_sql("history")})
SELECT model_name, count(*) AS n_points, -{WQL} AS score_val,
    (row_number() OVER (ORDER BY score_val DESC, model_name))::INT AS model_rank
FROM forecasts JOIN training USING (item_id, step)
GROUP BY model_name HAVING sum(abs(y)) > 0"""
