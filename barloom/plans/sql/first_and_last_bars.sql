-- uses: last_bars
SELECT series_id, side, row_no, ts, close_price, high_price, low_price, open_price, volume
FROM (SELECT *, 'head' AS side FROM clean_hourly_bars WHERE row_no < 5 UNION ALL SELECT *, 'last' FROM last_bars)
