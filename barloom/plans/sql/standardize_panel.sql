-- uses: load_currency_panel
SELECT *, IF(min(price) OVER series < max(price) OVER series,
             (price - avg(price) OVER series) / stddev_samp(price) OVER series, NULL) AS z_score
FROM load_currency_panel
WINDOW series AS (PARTITION BY series_id, currency)
