-- Each bar three times: with its open, its high and its low as x.
-- uses: clean_hourly_bars
SELECT series_id, row_no, close_price, unnest(['open', 'high', 'low']) AS compared_price,
       unnest([open_price, high_price, low_price]) AS x
FROM clean_hourly_bars
