-- uses: refreshed_bars as indicator_input, indicators
SELECT * EXCLUDE (n_old_bars), n_old_bars FROM indicators
