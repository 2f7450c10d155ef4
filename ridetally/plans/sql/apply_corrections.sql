-- uses: kept_rows
WITH versions AS (
    SELECT * FROM kept_rows
    UNION ALL BY NAME
    SELECT * FROM hourly_corrections WHERE dteday IS NOT NULL AND hr IS NOT NULL
)
SELECT station_id, dteday, hr, city_id, weathersit,
       if(isnan(temp), NULL, temp) * 41 AS temp_celsius,
       casual, registered, cnt, correction_id
FROM versions
QUALIFY withdrawn IS NOT TRUE AND row_number() OVER (
    PARTITION BY station_id, dteday, hr ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
