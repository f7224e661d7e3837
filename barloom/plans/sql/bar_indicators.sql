-- uses: clean_hourly_bars as indicator_input, indicators
SELECT * EXCLUDE (bar_id) FROM indicators
