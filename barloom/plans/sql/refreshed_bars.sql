-- The complete bars of each series in the later of two refreshes that has any, with their number in the first.
-- uses: finite_downloads
WITH runs(run_no, period_end, fetched_before) AS (
    VALUES (1, DATE '2025-06-01', TIMESTAMP '2025-06-01'), (2, DATE '2025-06-19', TIMESTAMP 'infinity')
), winners AS (
    SELECT * FROM finite_downloads
    JOIN runs ON ts >= period_end - 730 AND ts < period_end AND fetched_at < fetched_before
    QUALIFY row_number() OVER (PARTITION BY run_no, series_id, ts ORDER BY bar_id) = 1
)
SELECT series_id, ts, close_price, high_price, low_price, open_price, volume,
       count(*) FILTER (run_no = 1) OVER (PARTITION BY series_id) AS n_old_bars,
       row_number() OVER (PARTITION BY series_id, run_no ORDER BY ts) - 1 AS row_no
FROM winners
WHERE is_complete
QUALIFY run_no = max(run_no) OVER (PARTITION BY series_id)
