WITH trades AS (
    SELECT DISTINCT ON (tick_id) series_id, ts, quantity::DOUBLE AS size FROM trade_ticks
), quartiles AS (
    SELECT series_id, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.75) AS q3 FROM trades GROUP BY ALL
), judged AS (
    SELECT series_id, date_trunc('hour', ts) AS ts, size,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
           coalesce(size < low_fence OR size > high_fence, false) AS is_outside
    FROM trades JOIN quartiles USING (series_id)
)
SELECT series_id, ts, low_fence, high_fence,
       count(*) FILTER (NOT is_outside) AS n_kept, count(*) FILTER (is_outside) AS n_quarantined,
       coalesce(sum(size) FILTER (NOT is_outside), 0) AS kept_volume,
       coalesce(sum(size) FILTER (is_outside), 0) AS quarantined_volume
FROM judged
GROUP BY ALL
