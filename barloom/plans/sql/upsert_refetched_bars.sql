-- uses: finite_downloads
SELECT series_id, ts, bar_id, fetched_at, close_price, high_price, low_price, open_price, volume,
       CASE WHEN bool_and(fetched_at < DATE '2025-06-01') OVER versions THEN 'kept'
            WHEN bool_and(fetched_at >= DATE '2025-06-01') OVER versions THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM finite_downloads
WHERE is_complete
WINDOW versions AS (PARTITION BY series_id, ts)
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC, bar_id) = 1
