-- The calendar features of the times in `calendar_input`.
SELECT series_id, ts, year(ts)::INT AS year_no, month(ts)::INT AS month_no, hour(ts)::INT AS hour_no,
       (isodow(ts) - 1)::INT AS weekday_no, dayname(ts) AS day_name, monthname(ts) AS month_name,
       (day_name IN ('Saturday', 'Sunday'))::INT AS is_weekend,
       [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month_no] AS season_no,
       sin(2 * pi() * month_no / 12) AS month_sin, cos(2 * pi() * month_no / 12) AS month_cos,
       sin(2 * pi() * hour_no / 24) AS hour_sin, cos(2 * pi() * hour_no / 24) AS hour_cos,
       (weekday_no = 0)::INT AS dow_0, (weekday_no = 1)::INT AS dow_1, (weekday_no = 2)::INT AS dow_2,
       (weekday_no = 3)::INT AS dow_3, (weekday_no = 4)::INT AS dow_4, (weekday_no = 5)::INT AS dow_5,
       (weekday_no = 6)::INT AS dow_6, (season_no = 1)::INT AS season_1, (season_no = 2)::INT AS season_2,
       (season_no = 3)::INT AS season_3, (season_no = 4)::INT AS season_4
FROM calendar_input
