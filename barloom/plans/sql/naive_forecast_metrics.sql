-- uses: bar_differences
SELECT series_id, count(*) AS n_scored, avg(close_change ^ 2) AS mse, avg(abs(close_change)) AS mae,
       avg(abs(close_change) / greatest(abs(close_price), pow(2, -52))) AS mape,
       IF(min(close_price) = max(close_price), (mse = 0)::DOUBLE, 1 - mse / var_pop(close_price)) AS r2
FROM bar_differences JOIN clean_hourly_bars USING (series_id, ts)
GROUP BY series_id
