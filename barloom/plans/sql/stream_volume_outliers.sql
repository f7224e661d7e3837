-- uses: clean_hourly_bars
WITH quartiles AS (
    SELECT series_id, quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3
    FROM clean_hourly_bars WHERE ts < DATE '2025-05-01' GROUP BY ALL
)
SELECT series_id, ts, volume, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM clean_hourly_bars JOIN quartiles USING (series_id)
WHERE ts >= DATE '2025-05-01' AND (volume < low_fence OR volume > high_fence)
