-- The six indicators of `indicator_input`, whose rows are numbered per series in row_no, computed row by row.
WITH RECURSIVE numbered AS MATERIALIZED (SELECT * FROM indicator_input), averages AS (
    SELECT series_id, row_no, close_price AS previous, close_price AS ema, close_price AS fast, close_price AS slow,
           0::DOUBLE AS signal, 0::DOUBLE AS gain, 0::DOUBLE AS loss, (high_price - low_price) / 14 AS true_range
    FROM numbered
    WHERE row_no = 0
    UNION ALL
    SELECT bar.series_id, bar.row_no, close_price,
           (1 - 2 / 21) * ema + 2 / 21 * close_price,
           (1 - 2 / 13) * fast + 2 / 13 * close_price AS next_fast,
           (1 - 2 / 27) * slow + 2 / 27 * close_price AS next_slow,
           IF(bar.row_no <= 25, next_fast - next_slow, 0.8 * signal + 0.2 * (next_fast - next_slow)),
           (13 * gain + greatest(close_price - previous, 0)) / 14,
           (13 * loss + greatest(previous - close_price, 0)) / 14,
           (IF(bar.row_no <= 13, 14, 13) * true_range
               + greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous))) / 14
    FROM averages JOIN numbered AS bar ON bar.series_id = averages.series_id AND bar.row_no = averages.row_no + 1
)
SELECT numbered.* EXCLUDE (row_no),
       IF(row_no >= 19, ema, NULL) AS ema20,
       IF(row_no >= 13, IF(loss = 0, 100, 100 - 100 / (1 + gain / loss)), NULL) AS rsi14,
       IF(row_no >= 13, true_range, 0) AS atr14,
       IF(row_no >= 25, fast - slow, NULL) AS macd,
       IF(row_no >= 33, signal, NULL) AS macd_signal,
       IF(row_no >= 33, fast - slow - signal, NULL) AS macd_hist
FROM numbered JOIN averages USING (series_id, row_no)
