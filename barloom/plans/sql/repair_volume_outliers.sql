-- uses: volume_outliers
WITH flagged AS (
    SELECT series_id, ts, bar.volume, low_fence IS NOT NULL AS is_outlier
    FROM clean_hourly_bars AS bar LEFT JOIN volume_outliers USING (series_id, ts)
), good AS (SELECT * FROM flagged WHERE volume IS NOT NULL AND NOT is_outlier)
SELECT bar.*,
       earlier.volume + coalesce((later.volume - earlier.volume)
           * epoch(bar.ts - earlier.ts) / epoch(later.ts - earlier.ts), 0) AS repaired_volume
FROM flagged AS bar
ASOF LEFT JOIN good AS earlier ON earlier.series_id = bar.series_id AND bar.ts >= earlier.ts
ASOF LEFT JOIN good AS later ON later.series_id = bar.series_id AND bar.ts < later.ts
