-- uses: numbered_file_bars as indicator_input, indicators
SELECT * EXCLUDE (file_id, line_no) FROM indicators
