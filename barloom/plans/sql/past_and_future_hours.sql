-- The time of every bar, and the 25 hours after each series' last one with their step_no.
-- uses: last_bars
SELECT series_id, ts, NULL::INT AS step_no FROM clean_hourly_bars
UNION ALL
SELECT series_id, ts + to_hours(step_no), step_no FROM (SELECT *, unnest(range(1, 26))::INT AS step_no FROM last_bars)
