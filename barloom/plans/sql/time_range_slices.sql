-- uses: clean_hourly_bars
SELECT series_id, ts,
       CASE WHEN ts > DATE '2025-01-31' AND ts < DATE '2025-02-13' THEN 0
            WHEN ts > DATE '2025-03-20' AND ts < DATE '2025-03-30' THEN 1
            WHEN ts > DATE '2025-06-03' THEN 2 END AS slice_no,
       close_price, volume
FROM clean_hourly_bars
WHERE slice_no IS NOT NULL
