-- uses: bar_indicators
SELECT series_id, ts, close_price, ema20, rsi14, atr14, macd, macd_signal, macd_hist FROM bar_indicators
