-- uses: last_bars
WITH durations AS (
    SELECT DISTINCT request_id, series_id,
           horizon_value::BIGINT * CASE lower(trim(horizon_unit, ' ')) WHEN 'h' THEN 1 WHEN 'd' THEN 24 END AS n_hours
    FROM forecast_requests
), steps AS (
    SELECT *, unnest(generate_series(1, n_hours + 1))::INT AS step_no FROM durations WHERE n_hours BETWEEN 0 AND 17520
)
SELECT request_id, step_no, series_id, ts + to_hours(step_no) AS ts FROM steps JOIN last_bars USING (series_id)
