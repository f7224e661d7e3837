-- uses: load_daily_quotes
WITH buckets AS (
    SELECT series_id, unnest(['month', 'weekday']) AS calendar_part,
           unnest([month(quote_date), isodow(quote_date) - 1])::INT AS bucket_no, price
    FROM load_daily_quotes
    UNION ALL
    SELECT DISTINCT series_id, 'weekday', unnest(range(7))::INT, NULL FROM load_daily_quotes
)
SELECT series_id, calendar_part, bucket_no, count(price) AS n_prices, avg(price) AS mean_price FROM buckets GROUP BY ALL
