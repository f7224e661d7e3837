-- The non-blank lines after each accepted header, typed.
-- uses: vendor_headers
WITH numbered AS (
    SELECT file_id, series_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM vendor_headers
    WHERE series_id IS NOT NULL
), cut AS (
    SELECT *, trim(split(line, ',')[1], ' ') AS stamp,
           [IF(regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(field AS DOUBLE)), TRY_CAST(field AS DOUBLE), NULL)
            FOR field IN split(line, ',')] AS numbers
    FROM numbered
    WHERE line_no >= 4 AND line != ''
)
SELECT file_id, line_no, series_id,
       IF(regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]([01]\d|2[0-3]):[0-5]\d)?') AND stamp >= '0001',
          try_strptime(stamp[:19], '%Y-%m-%d %H:%M:%S') - to_minutes(IF(stamp[20] = '-', -1, 1)
              * coalesce(60 * TRY_CAST(stamp[21:22] AS INT) + TRY_CAST(stamp[24:25] AS INT), 0)),
          NULL) AS ts,
       numbers[2] AS close_price, numbers[3] AS high_price, numbers[4] AS low_price, numbers[5] AS open_price,
       numbers[6] AS volume, list_count(numbers[2:5]) = 4 AS has_prices
FROM cut
