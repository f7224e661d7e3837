-- uses: daily_moves
SELECT series_id, side,
       row_number() OVER (PARTITION BY series_id, side ORDER BY direction * move_pct, quote_date)::INT AS swing_rank,
       quote_date, price, move_pct
FROM (SELECT *, unnest(['largest', 'smallest']) AS side, unnest([-1, 1]) AS direction FROM daily_moves)
WHERE move_pct IS NOT NULL
QUALIFY swing_rank <= 10
