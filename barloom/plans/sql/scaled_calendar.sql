-- The calendar features of past and future hours, scaled by their range over the past ones.
-- uses: past_and_future_hours as calendar_input, calendar_parts
WITH parts AS (
    SELECT *, [year_no, month_sin, month_cos, hour_sin, hour_cos] AS x
    FROM calendar_parts JOIN past_and_future_hours USING (series_id, ts)
), ranges AS (
    SELECT series_id, [min(x[1]), min(x[2]), min(x[3]), min(x[4]), min(x[5])] AS low,
           [max(x[1]), max(x[2]), max(x[3]), max(x[4]), max(x[5])] AS high
    FROM parts WHERE step_no IS NULL GROUP BY ALL
), scaled AS (
    SELECT *, [IF(high[i] - low[i] < 1e-9, 0, (x[i] - low[i]) / (high[i] - low[i])) FOR i IN range(1, 6)] AS y
    FROM parts JOIN ranges USING (series_id)
)
SELECT series_id, step_no, ts, y[1] AS year_scaled, y[2] AS month_sin, y[3] AS month_cos, is_weekend,
       y[4] AS hour_sin, y[5] AS hour_cos, dow_0, dow_1, dow_2, dow_3, dow_4, dow_5, dow_6,
       season_1, season_2, season_3, season_4
FROM scaled
