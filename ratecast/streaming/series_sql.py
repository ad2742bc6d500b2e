"""DuckDB reference queries for the series streams' output once all input is processed."""

from ratecast.plans.series_sql import DELIVERY_CTES

STREAM_LATEST_FEATURES = f"""
WITH {DELIVERY_CTES}
SELECT item_id, len(newest_first) AS n_days, last_day + 1 AS next_day, newest_first[1] AS lag_1,
    newest_first[7] AS lag_7, list_avg(newest_first[:7]) AS rolling_mean_7,
    list_stddev_samp(newest_first[:7]) AS rolling_std_7
FROM (SELECT item_id, max(ts) AS last_day, list(y ORDER BY ts DESC) AS newest_first FROM winners GROUP BY item_id)"""

STREAM_FORECAST_MONITOR = f"""
WITH {DELIVERY_CTES}
SELECT model_name, window_no, count(*) AS n_scored, sqrt(avg((mean - y) ** 2)) AS rmse,
    count(*) FILTER (isfinite(q10) AND isfinite(q90) AND (y < q10 OR y > q90)) AS n_outside
FROM (SELECT DISTINCT * FROM forecast_log) JOIN winners USING (item_id, ts)
WHERE isfinite(mean) GROUP BY ALL"""
