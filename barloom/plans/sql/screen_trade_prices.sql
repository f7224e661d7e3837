-- uses: ordered_ticks
WITH framed AS (
    SELECT tick_id, series_id, ts, price, quantile_disc(IF(price > 0, price, NULL), 0.5) OVER around AS local_median
    FROM ordered_ticks
    WINDOW around AS (PARTITION BY series_id ORDER BY row_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT *, IF(price BETWEEN local_median / 1.25 AND local_median * 1.25, 'kept', 'quarantined') AS outcome FROM framed
