-- Every upload's non-empty lines, and the names in the first of them.
SELECT *,
       header = expected AS header_ok
FROM (
    SELECT file_id, city_id, station_id,
           [line FOR line IN regexp_split_to_array(
               regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines,
           coalesce([regexp_replace(name, '^"(.*)"$', '\1')
                     FOR name IN regexp_extract_all(lines[1] || ',', '("(?:[^"]|"")*"|[^,]*),', 1)],
                    []) AS header,
           ['instant', 'dteday', 'season', 'yr', 'mnth', 'hr', 'holiday', 'weekday', 'workingday',
            'weathersit', 'temp', 'atemp', 'hum', 'windspeed', 'casual', 'registered', 'cnt'] AS expected
    FROM hourly_files
)
