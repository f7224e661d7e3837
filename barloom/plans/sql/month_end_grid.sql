-- uses: load_currency_panel
WITH days AS (
    SELECT series_id, currency,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS month_end
    FROM load_currency_panel GROUP BY series_id, currency
), months AS (
    SELECT series_id, currency, last_day(price_date) AS month_end,
           max(price) FILTER (price_date = last_day(price_date)) AS price, arg_max(price, price_date) AS snapped_price
    FROM load_currency_panel GROUP BY ALL
)
SELECT * FROM days LEFT JOIN months USING (series_id, currency, month_end) WHERE month_end = last_day(month_end)
