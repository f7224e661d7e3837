-- The clean bars of the runs before June and of those since, of which the later count.
-- uses: finite_downloads
WITH loads AS (
    SELECT *, fetched_at >= DATE '2025-06-01' AS is_later
    FROM finite_downloads
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY series_id, ts, is_later)
)
SELECT series_id, ts, bar_id, close_price, high_price, low_price, open_price, volume
FROM loads
WHERE is_complete
QUALIFY is_later = max(is_later) OVER (PARTITION BY series_id, ts)
