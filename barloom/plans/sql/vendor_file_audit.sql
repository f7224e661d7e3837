-- uses: read_vendor_files
WITH all_lines AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (ts IS NULL) AS n_bad_time,
           count(*) FILTER (ts IS NOT NULL AND NOT has_prices) AS n_bad_price
    FROM vendor_lines GROUP BY ALL
), kept AS (
    SELECT file_id, count(*) AS n_kept, count(*) - count(volume) AS n_no_volume,
           count(*) - count(DISTINCT ts) AS n_repeated, min(ts) AS first_ts, max(ts) AS last_ts
    FROM read_vendor_files GROUP BY ALL
)
SELECT file_id,
       CASE WHEN body IS NULL OR body = '' THEN 'empty'
            WHEN series_id IS NULL THEN 'bad_header' ELSE 'ok' END AS status,
       series_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_bad_time, 0) AS n_bad_time,
       coalesce(n_bad_price, 0) AS n_bad_price, coalesce(n_kept, 0) AS n_kept,
       coalesce(n_no_volume, 0) AS n_no_volume, coalesce(n_repeated, 0) AS n_repeated, first_ts, last_ts
FROM vendor_headers LEFT JOIN all_lines USING (file_id) LEFT JOIN kept USING (file_id)
