-- uses: bar_indicators
SELECT series_id, column_name, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, count(x) AS n_filled,
       avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM bar_indicators UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    close_price, high_price, low_price, open_price, volume, ema20, rsi14, atr14, macd, macd_signal, macd_hist))
GROUP BY ALL
