-- Each trade with a finite price once, numbered per series, in the shape of a bar.
SELECT *, price AS close_price, price AS high_price, price AS low_price,
       row_number() OVER (PARTITION BY series_id ORDER BY ts, tick_id) - 1 AS row_no
FROM (SELECT DISTINCT ON (tick_id) * FROM trade_ticks WHERE isfinite(price))
