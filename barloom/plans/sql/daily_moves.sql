-- The typed quotes with the percent move of their last known price.
-- uses: load_daily_quotes
SELECT *, 100 * (known / nullif(lag(known) OVER (PARTITION BY series_id ORDER BY quote_date), 0) - 1) AS move_pct
FROM (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY quote_date) AS known
    FROM load_daily_quotes
)
