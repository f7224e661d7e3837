-- uses: top_swings
SELECT series_id, quote_date, price, volume, move_pct,
       (isodow(quote_date) - 1)::INT AS weekday_no, month(quote_date)::INT AS month_no,
       EXISTS (FROM top_swings WHERE series_id = moves.series_id AND quote_date = moves.quote_date) AS is_swing,
       (SELECT count(*) FROM macro_events WHERE event_date = moves.quote_date) AS n_events
FROM daily_moves AS moves
