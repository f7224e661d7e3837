-- uses: ordered_ticks
SELECT series_id, date_trunc('hour', ordered_ticks.ts) AS ts, arg_max(price, row_no) AS close_price,
       max(price) AS high_price, min(price) AS low_price, arg_min(price, row_no) AS open_price,
       sum(quantity)::DOUBLE AS volume, count(*) AS n_ticks
FROM ordered_ticks
GROUP BY ALL
