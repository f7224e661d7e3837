WITH texts AS (
    SELECT quote_id, series_id, trim(quote_date, ' ') AS day, replace(trim(vol, ' '), ',', '') AS units,
           [replace(trim(cell, ' '), ',', '') FOR cell IN [price, open_price, high_price, low_price]]
               || [regexp_replace(units, '[KM]$', ''), replace(trim(change_pct, ' '), '%', '')] AS cells
    FROM daily_quotes
), typed AS (
    SELECT series_id, try_strptime(day, '%m/%d/%Y')::DATE AS quote_date,
           [IF(regexp_full_match(cell, '[+-]?\d+(\.\d+)?'), TRY_CAST(cell AS DOUBLE), NULL)
            FOR cell IN cells] AS numbers,
           CASE units[-1] WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1 END AS unit
    FROM texts
    WHERE regexp_full_match(day, '\d\d?/\d\d?/\d{4}') AND year(quote_date) >= 1
    QUALIFY row_number() OVER (PARTITION BY series_id, quote_date ORDER BY quote_id) = 1
)
SELECT series_id, quote_date, numbers[1] AS price, numbers[2] AS open_price, numbers[3] AS high_price,
       numbers[4] AS low_price,
       coalesce(numbers[5] * unit, avg(numbers[5] * unit) OVER (PARTITION BY series_id)) AS volume,
       numbers[5] IS NULL AND volume IS NOT NULL AS volume_filled, numbers[6] AS change_pct
FROM typed
