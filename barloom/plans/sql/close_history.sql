-- The eleven values of each enriched bar that has them all, with the close replaced by its change.
-- uses: bar_indicators
SELECT series_id, ts,
       [close_price - lag(close_price) OVER (PARTITION BY series_id ORDER BY ts), high_price, low_price, open_price,
        volume, ema20, rsi14, atr14, macd, macd_signal, macd_hist] AS x
FROM bar_indicators
QUALIFY list_count(x) = 11
