-- uses: finite_downloads
SELECT series_id, ts, bar_id, close_price, high_price, low_price, open_price, volume,
       date_trunc('week', fetched_at)::DATE AS batch_week
FROM finite_downloads
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY date_trunc('week', fetched_at), bar_id) = 1
