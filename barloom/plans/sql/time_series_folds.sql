-- uses: clean_hourly_bars
SELECT series_id, fold_no, len(times) - (20 - fold_no) * 240 - 24 AS n_train, times[1] AS train_start,
       times[n_train] AS train_end, times[n_train + 25] AS test_start, times[n_train + 24 + 240] AS test_end
FROM (
    SELECT series_id, list(ts ORDER BY ts) AS times, unnest(range(20))::INT AS fold_no
    FROM clean_hourly_bars GROUP BY series_id
)
WHERE n_train >= 1
