-- uses: load_currency_panel
SELECT *, avg(price) OVER nearby AS smoothed
FROM load_currency_panel
WINDOW nearby AS (PARTITION BY series_id, currency ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND 4 FOLLOWING)
QUALIFY count(*) OVER nearby = 11
