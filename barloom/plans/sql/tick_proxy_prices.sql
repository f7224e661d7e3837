-- uses: screen_trade_prices
WITH sound AS (
    SELECT series_id, tick_id, ts, price FROM screen_trade_prices WHERE outcome = 'kept'
), asked AS (
    SELECT sound.*, proxy_id FROM sound JOIN instruments USING (series_id) WHERE proxy_id != series_id
), offered AS (SELECT * FROM sound QUALIFY tick_id = max(tick_id) OVER (PARTITION BY series_id, ts))
SELECT asked.*, proxy.tick_id AS proxy_tick_id, proxy.ts AS proxy_ts, proxy.price AS proxy_price
FROM asked
ASOF LEFT JOIN offered AS latest ON latest.series_id = asked.proxy_id AND asked.ts >= latest.ts
LEFT JOIN offered AS proxy ON proxy.tick_id = IF(latest.ts >= asked.ts - INTERVAL 1 HOUR, latest.tick_id, NULL)
