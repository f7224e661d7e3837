-- The first good line of each series and time, numbered in time order.
-- uses: stream_vendor_files
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no FROM stream_vendor_files
