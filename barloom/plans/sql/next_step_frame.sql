-- uses: close_history, last_bars
SELECT series_id, ts + INTERVAL 1 HOUR AS ts, close_price AS next_open,
       flatten(history[-25:]) || history[-1][2:3] || [close_price] || history[-1][5:] || [1] AS features
FROM (SELECT series_id, list(x ORDER BY ts) AS history FROM close_history GROUP BY ALL) JOIN last_bars USING (series_id)
WHERE len(history) >= 25
