-- uses: load_daily_quotes
SELECT series_id, macro_id, event_date, event_label, first_date, last_date
FROM (SELECT series_id, min(quote_date) AS first_date, max(quote_date) AS last_date FROM load_daily_quotes GROUP BY ALL)
JOIN macro_events ON event_date BETWEEN first_date AND last_date
