-- uses: finite_downloads
WITH winners AS (
    SELECT series_id, ts, fetched_at::DATE AS batch_date, bar_id,
           close_price, high_price, low_price, open_price, volume,
           count(DISTINCT fetched_at::DATE) OVER bar AS n_batches, count(*) OVER bar AS n_copies
    FROM finite_downloads
    WINDOW bar AS (PARTITION BY series_id, ts)
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY batch_date, bar_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no FROM winners
