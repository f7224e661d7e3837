-- uses: compared_prices
SELECT series_id, compared_price, count(*) AS n_bars, avg(abs(x - close_price)) AS mae,
       avg(abs((x - close_price) / nullif(close_price, 0))) AS relative_error
FROM compared_prices
GROUP BY ALL
