-- uses: clean_hourly_bars
WITH hours AS (
    SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM clean_hourly_bars GROUP BY series_id
)
SELECT series_id, ts, close_price, high_price, low_price, bar_id IS NULL AS is_gap
FROM hours LEFT JOIN clean_hourly_bars USING (series_id, ts)
