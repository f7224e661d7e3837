-- uses: clean_hourly_bars
WITH periods(chart_period, n_days) AS (
    VALUES ('day', 1), ('week', 7), ('month', 30), ('year', 365), ('all', NULL)
), bars AS (
    SELECT *, max(ts) OVER (PARTITION BY series_id) AS series_end,
           min(close_price) OVER (PARTITION BY series_id ORDER BY ts DESC) AS lowest_to_come
    FROM clean_hourly_bars
)
SELECT series_id, chart_period, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(close_price, ts) AS first_close, arg_max(close_price, ts) AS last_close,
       max(high_price) AS high_price, min(low_price) AS low_price,
       100 * (last_close / nullif(first_close, 0) - 1) AS move_pct,
       max(close_price - lowest_to_come) AS max_drawdown
FROM bars JOIN periods ON n_days IS NULL OR ts > series_end - to_days(n_days)
GROUP BY series_id, chart_period
