-- uses: ticks_to_hourly_bars
SELECT * FROM ticks_to_hourly_bars
