-- uses: read_vendor_files
SELECT series_id, ts, file_id, line_no, close_price, high_price, low_price, open_price, volume
FROM read_vendor_files
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY file_id, line_no) = 1
