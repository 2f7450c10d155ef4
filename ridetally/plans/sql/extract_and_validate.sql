-- uses: parsed_lines
WITH contents AS (
    SELECT file_id,
           bool_and(well_formed) AS well_formed,
           min(dteday) AS first_date,
           max(dteday) AS last_date,
           bool_or(is_first AND n_codes < 8) AS null_code,
           count(*) AS n_lines,
           coalesce(sum(cnt), 0)::BIGINT AS rentals,
           avg(cnt) AS mean
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY file_id, dteday, hr ORDER BY line_no) = 1 AS is_first,
               list_count([season, yr, mnth, hr, holiday, weekday, workingday, weathersit]) AS n_codes
        FROM parsed_lines
    )
    GROUP BY file_id
)
SELECT file_id, station_id,
       CASE
           WHEN NOT header_ok THEN 'bad_header'
           WHEN NOT well_formed THEN 'bad_line'
           WHEN first_date IS NULL THEN 'no_dates'
           WHEN year(first_date) < 2011 OR year(last_date) > 2012 THEN 'out_of_range'
           WHEN null_code THEN 'null_code'
           ELSE 'success'
       END AS status,
       if(status = 'success', n_lines, NULL) AS records,
       if(status = 'success', first_date || ' to ' || last_date, NULL) AS date_range,
       if(status = 'success', rentals, NULL) AS total_rentals,
       if(status = 'success', mean, NULL) AS avg_rentals
FROM file_lines
LEFT JOIN contents USING (file_id)
