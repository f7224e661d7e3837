-- uses: ordered_ticks
SELECT series_id, tick_id, ts, price, previous_close, 100 * (price / nullif(previous_close, 0) - 1) AS move_pct
FROM (
    SELECT *, (SELECT arg_max(price, row_no) FROM ordered_ticks
               WHERE series_id = latest.series_id AND ts::DATE < latest.ts::DATE) AS previous_close
    FROM (SELECT * FROM ordered_ticks QUALIFY row_no = max(row_no) OVER (PARTITION BY series_id)) AS latest
)
