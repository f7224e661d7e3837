-- uses: clean_hourly_bars
SELECT series_id, ts, row_no, IF(ts < DATE '2025-05-01', 'train', 'test') AS by_date,
       IF(row_no < n * 60 // 100, 'train', 'test') AS by_60, IF(row_no < n * 80 // 100, 'train', 'test') AS by_80,
       IF(row_no < n * 98 // 100, 'train', 'test') AS by_98
FROM (SELECT *, count(*) OVER (PARTITION BY series_id) AS n FROM clean_hourly_bars)
