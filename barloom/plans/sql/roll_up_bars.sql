-- uses: clean_hourly_bars
SELECT series_id, bar_interval, date_trunc(bar_interval, ts)::DATE AS period_start,
       arg_max(close_price, ts) AS close_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_min(open_price, ts) AS open_price, sum(volume) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest(['day', 'week', 'month']) AS bar_interval FROM clean_hourly_bars)
GROUP BY ALL
