-- uses: daily_moves
SELECT series_id, macro_id, event_date, event_label, price, move_pct
FROM daily_moves JOIN macro_events ON event_date = quote_date
