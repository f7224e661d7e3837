-- uses: load_currency_panel
WITH shared AS (
    SELECT series_id, a.currency AS currency_a, b.currency AS currency_b, a.price AS x, b.price AS y,
           a.price - lag(a.price) OVER pair AS dx, b.price - lag(b.price) OVER pair AS dy
    FROM load_currency_panel AS a JOIN load_currency_panel AS b USING (series_id, price_date)
    WHERE a.currency < b.currency
    WINDOW pair AS (PARTITION BY series_id, a.currency, b.currency ORDER BY price_date)
)
SELECT series_id, currency_a, currency_b, count(*) AS n_dates,
       IF(least(max(x) - min(x), max(y) - min(y)) >= 1e-9, corr(x, y), NULL) AS level_corr,
       IF(least(max(dx) - min(dx), max(dy) - min(dy)) >= 1e-9, corr(dx, dy), NULL) AS change_corr
FROM shared
GROUP BY ALL
HAVING count(*) >= 3
