-- uses: numbered_tick_bars as indicator_input, indicators
SELECT * EXCLUDE (n_ticks) FROM indicators
