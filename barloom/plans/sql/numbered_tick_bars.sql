-- The hourly bars of the trades, numbered in time order.
-- uses: ticks_to_hourly_bars
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no FROM ticks_to_hourly_bars
