-- uses: clean_hourly_bars as calendar_input, calendar_parts
SELECT * FROM calendar_parts
