-- uses: load_currency_panel
SELECT series_id, currency, price_date, price AS label, list(price) OVER earlier || [1] AS features
FROM load_currency_panel
WINDOW earlier AS (PARTITION BY series_id, currency ORDER BY price_date ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 9
