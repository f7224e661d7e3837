-- The downloaded rows with null in place of NaN and infinities.
SELECT bar_id, series_id, ts,
       IF(isfinite(close_price), close_price, NULL) AS close_price,
       IF(isfinite(high_price), high_price, NULL) AS high_price,
       IF(isfinite(low_price), low_price, NULL) AS low_price,
       IF(isfinite(open_price), open_price, NULL) AS open_price,
       IF(isfinite(volume), volume, NULL) AS volume,
       coalesce(isfinite(close_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(open_price), false)
           AS is_complete,
       download_id, fetched_at
FROM hourly_bars
