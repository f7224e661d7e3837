-- uses: load_daily_quotes, load_currency_panel
WITH records AS (
    SELECT series_id, 'daily' AS frequency, quote_date AS day, quote_id AS id FROM daily_quotes
    UNION ALL
    SELECT series_id, 'monthly', price_date, entry_id FROM monthly_prices
), winners AS (
    SELECT series_id, frequency, try_strptime(trim(day, ' '), '%m/%d/%Y')::DATE AS price_date, min(place) AS record_no
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, frequency ORDER BY id) AS place FROM records)
    WHERE regexp_full_match(day, ' *\d\d?/\d\d?/\d{4} *')
    GROUP BY ALL
), numbers AS (
    SELECT series_id, 'daily' AS frequency, quote_date AS price_date,
           unnest(['Price', 'Open', 'High', 'Low', 'Vol.', 'Change %']) AS measure,
           unnest([price, open_price, high_price, low_price, volume, change_pct]) AS value, volume_filled
    FROM load_daily_quotes
    UNION ALL
    SELECT series_id, 'monthly', price_date, currency, price, false FROM load_currency_panel
)
SELECT series_id, frequency, price_date, measure, value, record_no, volume_filled AND measure = 'Vol.' AS is_filled
FROM numbers JOIN winners USING (series_id, frequency, price_date)
WHERE value IS NOT NULL
