-- uses: ordered_ticks as indicator_input, indicators
SELECT tick_id, series_id, ts, price, ema20, rsi14, macd, macd_signal, macd_hist FROM indicators
