-- uses: clean_hourly_bars
WITH moves AS (
    SELECT own.series_id, proxy_id, own.close_price / lag(own.close_price) OVER series - 1 AS x,
           proxy.close_price / lag(proxy.close_price) OVER series - 1 AS y
    FROM instruments
    JOIN clean_hourly_bars AS own ON own.series_id = instruments.series_id AND own.close_price > 0
    JOIN clean_hourly_bars AS proxy ON proxy.series_id = proxy_id AND proxy.ts = own.ts AND proxy.close_price > 0
    WINDOW series AS (PARTITION BY own.series_id ORDER BY own.ts)
    QUALIFY x IS NOT NULL
), gaps AS (
    SELECT series_id, abs(count(*) FILTER (is_own) OVER up_to - count(*) FILTER (NOT is_own) OVER up_to) AS gap
    FROM (SELECT series_id, unnest([x, y]) AS size, unnest([true, false]) AS is_own FROM moves)
    WINDOW up_to AS (PARTITION BY series_id ORDER BY size)
)
SELECT series_id, proxy_id, count(*) AS n_moves,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS move_corr,
       IF(min(y) < max(y), stddev_samp(x) / stddev_samp(y), NULL) AS sd_ratio,
       max(widest) / count(*) AS ks_distance
FROM moves JOIN (SELECT series_id, max(gap) AS widest FROM gaps GROUP BY ALL) USING (series_id)
GROUP BY series_id, proxy_id
HAVING count(*) >= 2
