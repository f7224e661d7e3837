WITH trades AS (
    SELECT DISTINCT tick_id, series_id, ts, quantity, quantity::DOUBLE AS size FROM trade_ticks
), quartiles AS (
    SELECT series_id, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.75) AS q3 FROM trades GROUP BY ALL
), flagged AS (
    SELECT trades.*, row_number() OVER (PARTITION BY series_id ORDER BY ts, tick_id) AS place,
           coalesce(size NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), false) AS is_outlier
    FROM trades JOIN quartiles USING (series_id)
), good AS (SELECT * FROM flagged WHERE size IS NOT NULL AND NOT is_outlier)
SELECT trade.* EXCLUDE (size, place),
       earlier.size + coalesce((later.size - earlier.size)
           * epoch(trade.ts - earlier.ts) / nullif(epoch(later.ts - earlier.ts), 0), 0) AS repaired_quantity
FROM flagged AS trade
ASOF LEFT JOIN good AS earlier ON earlier.series_id = trade.series_id AND trade.place >= earlier.place
ASOF LEFT JOIN good AS later ON later.series_id = trade.series_id AND trade.place < later.place
