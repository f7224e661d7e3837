-- uses: repair_volume_outliers, scaled_calendar
SELECT series_id, ts, repaired_volume AS volume, scaled_calendar.* EXCLUDE (series_id, step_no, ts)
FROM repair_volume_outliers JOIN scaled_calendar USING (series_id, ts)
