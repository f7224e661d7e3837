WITH dated AS (
    SELECT *, try_strptime(trim(price_date, ' '), '%m/%d/%Y')::DATE AS day
    FROM monthly_prices
    WHERE regexp_full_match(price_date, ' *\d\d?/\d\d?/\d{4} *') AND year(day) >= 1
    QUALIFY row_number() OVER (PARTITION BY series_id, day ORDER BY entry_id) = 1
), cells AS (
    SELECT series_id, unnest(['USD', 'EUR', 'JPY', 'CNY', 'RUB']) AS currency, day,
           replace(replace(trim(unnest([usd, eur, jpy, cny, rub]), ' '), chr(160), ''), ',', '.') AS cell
    FROM dated
)
SELECT series_id, currency, day AS price_date, TRY_CAST(cell AS DOUBLE) AS price
FROM cells
WHERE regexp_full_match(cell, '[+-]?\d+(\.\d+)?')
