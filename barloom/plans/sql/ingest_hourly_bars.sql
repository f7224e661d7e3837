-- uses: first_arrivals
SELECT series_id, ts, close_price, high_price, low_price, open_price, volume,
       ((ts::DATE - (DATE '2025-06-19' - 730)) // 60)::INT AS chunk_no,
       row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no
FROM first_arrivals
WHERE ts >= DATE '2025-06-19' - 730 AND ts < DATE '2025-06-19'
