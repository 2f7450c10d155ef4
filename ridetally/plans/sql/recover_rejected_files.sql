-- uses: file_lines
WITH split AS (
    SELECT file_id, station_id, expected,
           if(contains(lines[1], ','), ',', ';') AS sep,
           [[regexp_replace(field, '^"(.*)"$', '\1')
             FOR field IN regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1)]
            FOR line IN lines] AS fields
    FROM file_lines
    WHERE NOT header_ok
), files AS (
    SELECT *, coalesce([translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                        FOR name IN fields[1]], []) AS names
    FROM split
), arranged AS (
    SELECT file_id, line_no, len(sent) = len(names) AS fits,
           [nullif(sent[list_position(names, name)], '') FOR name IN expected] AS f
    FROM (SELECT file_id, expected, names, unnest(fields) AS sent, unnest(range(len(fields))) AS line_no FROM files)
    WHERE line_no > 0
), typed AS (
    SELECT file_id, TRY_CAST(f[2] AS DATE) AS dteday, TRY_CAST(f[11] AS DOUBLE) AS temp,
           TRY_CAST(f[17] AS BIGINT) AS cnt,
           list_count(f[3:10]) < 8 AND row_number() OVER (
               PARTITION BY file_id, f[2], TRY_CAST(f[6] AS INT) ORDER BY line_no) = 1 AS null_code,
           fits AND list_bool_and([
               field IS NULL OR CASE
                   WHEN i = 2 THEN regexp_full_match(field, '\d{4}-\d{2}-\d{2}')
                       AND TRY_CAST(field AS DATE) IS NOT NULL
                   WHEN i BETWEEN 3 AND 10 THEN regexp_full_match(field, '-?\d+')
                       AND TRY_CAST(field AS INT) IS NOT NULL
                   WHEN i BETWEEN 11 AND 14 THEN regexp_full_match(field, '-?\d+(\.\d+)?')
                   ELSE regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
               END FOR field, i IN f]) AS well_formed
    FROM arranged
), contents AS (
    SELECT file_id, bool_and(well_formed) AS well_formed, min(dteday) AS first_date,
           max(dteday) AS last_date, bool_or(null_code) AS null_code, count(*) AS n_lines,
           coalesce(sum(cnt), 0)::BIGINT AS rentals, avg(temp * 41) AS mean
    FROM typed
    GROUP BY file_id
)
SELECT file_id, station_id,
       CASE
           WHEN NOT list_has_all(names || ['temp', 'atemp', 'hum', 'windspeed'], expected)
               OR len([name FOR name IN names IF list_contains(expected, name)])
                   > len(list_intersect(names, expected)) THEN 'bad_header'
           WHEN NOT well_formed THEN 'bad_line'
           WHEN first_date IS NULL THEN 'no_dates'
           WHEN year(first_date) < 2011 OR year(last_date) > 2012 THEN 'out_of_range'
           WHEN null_code THEN 'null_code'
           ELSE 'recovered'
       END AS status,
       if(status = 'recovered', n_lines, NULL) AS records,
       if(status = 'recovered', rentals, NULL) AS total_rentals,
       if(status = 'recovered', mean, NULL) AS avg_temp_celsius
FROM files
LEFT JOIN contents USING (file_id)
