-- uses: hourly_grid
WITH known AS (SELECT * FROM hourly_grid WHERE NOT is_gap)
SELECT grid.series_id, grid.ts,
       earlier.close_price + coalesce((later.close_price - earlier.close_price)
           * epoch(grid.ts - earlier.ts) / epoch(later.ts - earlier.ts), 0) AS close_price,
       grid.is_gap AS is_filled
FROM hourly_grid AS grid
ASOF JOIN known AS earlier ON earlier.series_id = grid.series_id AND grid.ts >= earlier.ts
ASOF LEFT JOIN known AS later ON later.series_id = grid.series_id AND grid.ts < later.ts
