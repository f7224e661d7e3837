-- uses: load_currency_panel
WITH changes AS (
    SELECT series_id, currency, price_date,
           price - lag(price) OVER (PARTITION BY series_id, currency ORDER BY price_date) AS price_change
    FROM load_currency_panel
    QUALIFY price_change IS NOT NULL
)
SELECT *, stddev_samp(price_change) OVER (PARTITION BY series_id, currency, year(price_date)) AS year_sd,
       IF(year_sd >= 1e-9, price_change / year_sd, NULL) AS normalized_change
FROM changes
