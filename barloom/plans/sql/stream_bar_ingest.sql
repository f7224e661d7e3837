-- uses: first_arrivals
SELECT series_id, ts, bar_id, close_price, high_price, low_price, open_price, volume, n_versions FROM first_arrivals
