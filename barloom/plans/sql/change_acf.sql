-- uses: bar_differences
WITH centred AS (
    SELECT series_id, measure, x - avg(x) OVER series AS deviation, count(*) OVER series AS n,
           var_pop(x) OVER series AS variance, row_number() OVER (series ORDER BY ts) AS i
    FROM bar_differences UNPIVOT (x FOR measure IN (close_change, high_change, low_change))
    WINDOW series AS (PARTITION BY series_id, measure)
    QUALIFY max(x) OVER series - min(x) OVER series >= 1e-9
), correlations AS (
    SELECT a.series_id, a.measure, lag_no, a.n, sum(a.deviation * b.deviation / a.variance / a.n) AS acf
    FROM (SELECT *, unnest(range(1, 201))::INT AS lag_no FROM centred) AS a
    JOIN centred AS b ON b.series_id = a.series_id AND b.measure = a.measure AND b.i = a.i - lag_no
    GROUP BY ALL
)
SELECT series_id, measure, lag_no, acf,
       1.96 * sqrt((1 + 2 * (sum(acf ^ 2) OVER by_lag - acf ^ 2)) / n) AS band
FROM correlations
WINDOW by_lag AS (PARTITION BY series_id, measure ORDER BY lag_no)
