-- uses: clean_hourly_bars
WITH ranges AS (
    SELECT series_id, min(close_price) AS close_low, max(close_price) - min(close_price) AS close_range,
           min(volume) AS volume_low, max(volume) - min(volume) AS volume_range
    FROM clean_hourly_bars WHERE ts < DATE '2025-05-01' GROUP BY ALL
)
SELECT series_id, ts, ts < DATE '2025-05-01' AS is_train,
       IF(close_range = 0, 0, (close_price - close_low) / close_range) AS close_scaled,
       IF(volume_range = 0, 0 * volume, (volume - volume_low) / volume_range) AS volume_scaled
FROM clean_hourly_bars LEFT JOIN ranges USING (series_id)
