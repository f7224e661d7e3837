-- uses: repair_volume_outliers
WITH buckets AS (
    SELECT series_id, unnest(['year', 'season', 'month', 'weekday', 'hour']) AS calendar_part,
           unnest([year(ts), month(ts) % 12 // 3 + 1, month(ts), isodow(ts) - 1, hour(ts)])::INT AS bucket_no,
           repaired_volume
    FROM repair_volume_outliers
    UNION ALL
    SELECT DISTINCT series_id, 'month', unnest(range(1, 13))::INT, NULL FROM clean_hourly_bars
    UNION ALL
    SELECT DISTINCT series_id, 'weekday', unnest(range(7))::INT, NULL FROM clean_hourly_bars
)
SELECT series_id, calendar_part, bucket_no,
       CASE calendar_part WHEN 'season' THEN ['Winter', 'Spring', 'Summer', 'Fall'][bucket_no]
                          WHEN 'month' THEN monthname(make_date(2024, bucket_no, 1))
                          WHEN 'weekday' THEN dayname(DATE '2024-01-01' + bucket_no) END AS bucket_name,
       count(repaired_volume) AS n_values, avg(repaired_volume) AS mean_volume
FROM buckets
GROUP BY ALL
