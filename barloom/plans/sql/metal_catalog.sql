-- uses: series_catalog
SELECT metal, count(*) OVER same_metal AS n_series, (sum(series_catalog.n_bars) OVER same_metal)::BIGINT AS n_bars,
       series_id AS lead_series_id, last_ts, last_close
FROM series_catalog
WHERE metal IS NOT NULL
WINDOW same_metal AS (PARTITION BY metal)
QUALIFY row_number() OVER (same_metal ORDER BY series_catalog.n_bars DESC, series_id) = 1
