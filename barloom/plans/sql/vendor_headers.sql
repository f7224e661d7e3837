-- Each vendor file as a list of lines, with the instrument that its header names.
SELECT file_id, body, lines,
       IF(trim(split(lines[2], ',')[1], ' ') = 'Ticker',
          nullif(trim(split(lines[2], ',')[2], ' '), ''), NULL) AS series_id
FROM (SELECT *, [regexp_replace(line, '\r$', '') FOR line IN split(body, chr(10))] AS lines FROM bar_files)
