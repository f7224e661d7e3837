-- uses: scaled_calendar
SELECT * FROM scaled_calendar WHERE step_no IS NOT NULL
