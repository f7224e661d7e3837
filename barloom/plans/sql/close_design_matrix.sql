-- uses: close_history
SELECT series_id, ts, x[1] AS label,
       lag(x, 3) OVER series || lag(x, 2) OVER series || lag(x, 1) OVER series || x[2:] || [1] AS features
FROM close_history
WINDOW series AS (PARTITION BY series_id ORDER BY ts)
QUALIFY row_number() OVER series > 3
