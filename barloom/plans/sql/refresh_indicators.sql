-- uses: stream_indicators
WITH first_load AS (
    SELECT series_id, ts, arg_min(is_complete, bar_id) AS was_stored
    FROM finite_downloads
    WHERE fetched_at < DATE '2025-06-01'
    GROUP BY ALL
)
SELECT stream_indicators.*, was_stored IS NOT TRUE AS is_new
FROM stream_indicators LEFT JOIN first_load USING (series_id, ts)
