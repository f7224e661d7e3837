-- uses: clean_hourly_bars
SELECT series_id, ts, open_price - close_price AS open_spread, high_price - close_price AS high_spread,
       low_price - close_price AS low_spread
FROM clean_hourly_bars
