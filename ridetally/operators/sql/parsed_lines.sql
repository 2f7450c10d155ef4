-- uses: file_lines
-- The data lines of files with the right header, typed, and whether each is well formed.
WITH numbered AS (
    SELECT file_id, city_id, station_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
    FROM file_lines
    WHERE header_ok
), split AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS f
    FROM numbered
    WHERE line_no > 0
)
SELECT file_id, line_no, city_id, station_id,
       TRY_CAST(f[1] AS BIGINT) AS instant, TRY_CAST(f[2] AS DATE) AS dteday,
       TRY_CAST(f[3] AS INT) AS season, TRY_CAST(f[4] AS INT) AS yr,
       TRY_CAST(f[5] AS INT) AS mnth, TRY_CAST(f[6] AS INT) AS hr,
       TRY_CAST(f[7] AS INT) AS holiday, TRY_CAST(f[8] AS INT) AS weekday,
       TRY_CAST(f[9] AS INT) AS workingday, TRY_CAST(f[10] AS INT) AS weathersit,
       TRY_CAST(f[11] AS DOUBLE) AS temp, TRY_CAST(f[12] AS DOUBLE) AS atemp,
       TRY_CAST(f[13] AS DOUBLE) AS hum, TRY_CAST(f[14] AS DOUBLE) AS windspeed,
       TRY_CAST(f[15] AS BIGINT) AS casual, TRY_CAST(f[16] AS BIGINT) AS registered,
       TRY_CAST(f[17] AS BIGINT) AS cnt,
       len(f) = 17 AND list_bool_and([
           field = '' OR CASE
               WHEN i = 2 THEN regexp_full_match(field, '\d{4}-\d{2}-\d{2}')
                   AND TRY_CAST(field AS DATE) IS NOT NULL
               WHEN i BETWEEN 3 AND 10 THEN regexp_full_match(field, '-?\d+')
                   AND TRY_CAST(field AS INT) IS NOT NULL
               WHEN i BETWEEN 11 AND 14 THEN regexp_full_match(field, '-?\d+(\.\d+)?')
               ELSE regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
           END FOR field, i IN f]) AS well_formed
FROM split
