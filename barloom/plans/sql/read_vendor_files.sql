-- uses: vendor_lines
SELECT * EXCLUDE (has_prices) FROM vendor_lines WHERE ts IS NOT NULL AND has_prices
