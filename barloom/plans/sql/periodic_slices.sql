-- uses: clean_hourly_bars
WITH slices AS (SELECT n::INT AS slice_no, DATE '2023-07-01' + 150 * n::INT AS slice_start FROM range(5) AS t(n))
SELECT series_id, ts, slice_no, slice_start, slice_start + (7 - dayofweek(slice_start))::INT AS first_sunday,
       close_price, volume
FROM clean_hourly_bars JOIN slices ON ts > slice_start AND ts < slice_start + 29
