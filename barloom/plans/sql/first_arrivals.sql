-- The row with the lowest bar_id of each series and time, complete or not.
-- uses: finite_downloads
SELECT *, count(*) OVER (PARTITION BY series_id, ts) AS n_versions
FROM finite_downloads
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY bar_id) = 1
