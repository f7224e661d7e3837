-- uses: first_arrivals
WITH calls AS (
    SELECT series_id, count(*) AS n_rows, count(DISTINCT download_id) AS n_downloads FROM hourly_bars GROUP BY ALL
), variants AS (
    SELECT series_id, ts, count(*) AS n_variants
    FROM (SELECT DISTINCT series_id, ts, close_price, high_price, low_price, open_price, volume FROM finite_downloads)
    GROUP BY ALL
), winners AS (
    SELECT *,
           min(bar_id) OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS lowest_later_id,
           (epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 3600e6 AS gap_hours
    FROM first_arrivals
    WINDOW series AS (PARTITION BY series_id ORDER BY ts)
)
SELECT series_id, n_rows, n_downloads, count(*) AS n_times,
       count(*) FILTER (n_variants > 1) AS n_revised,
       count(*) FILTER (bar_id > lowest_later_id) AS n_late,
       count(*) FILTER (NOT is_complete) AS n_incomplete,
       count(*) FILTER (is_complete AND (high_price < open_price OR high_price < close_price
                                         OR low_price > open_price OR low_price > close_price)) AS n_inconsistent,
       max(gap_hours) AS longest_gap_hours
FROM winners JOIN variants USING (series_id, ts) JOIN calls USING (series_id)
GROUP BY ALL
