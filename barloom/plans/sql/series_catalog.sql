-- uses: clean_hourly_bars
SELECT series_id, nullif(lower(trim(instruments.metal, ' ')), '') AS metal, count(*) AS n_bars,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_max(close_price, ts) AS last_close
FROM clean_hourly_bars LEFT JOIN instruments USING (series_id)
GROUP BY ALL
