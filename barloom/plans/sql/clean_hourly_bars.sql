-- uses: first_arrivals
SELECT series_id, ts, bar_id, close_price, high_price, low_price, open_price, volume,
       row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no
FROM first_arrivals
WHERE is_complete
