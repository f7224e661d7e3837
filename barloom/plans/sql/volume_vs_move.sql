-- uses: daily_moves
WITH days AS (
    SELECT *, floor(volume + 0.5) AS units, min(floor(volume + 0.5)) OVER (PARTITION BY series_id) AS low,
           max(floor(volume + 0.5)) OVER (PARTITION BY series_id) AS high
    FROM daily_moves
    WHERE move_pct IS NOT NULL AND volume IS NOT NULL
)
SELECT series_id, IF(high = low, 1, least(20, 1 + floor(20 * (units - low) / (high - low))))::INT AS bin_no,
       count(*) AS n_days, avg(volume) AS mean_volume, avg(move_pct) AS mean_move, avg(abs(move_pct)) AS mean_abs_move
FROM days
GROUP BY ALL
