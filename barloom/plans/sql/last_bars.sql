-- The latest clean bar of each series.
-- uses: clean_hourly_bars
SELECT * FROM clean_hourly_bars QUALIFY ts = max(ts) OVER (PARTITION BY series_id)
