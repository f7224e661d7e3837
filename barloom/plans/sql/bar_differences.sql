-- uses: clean_hourly_bars
SELECT bar.series_id, bar.ts, previous.ts AS previous_ts, bar.close_price - previous.close_price AS close_change,
       bar.high_price - previous.high_price AS high_change, bar.low_price - previous.low_price AS low_change
FROM clean_hourly_bars AS bar
JOIN clean_hourly_bars AS previous ON previous.series_id = bar.series_id AND previous.row_no = bar.row_no - 1
