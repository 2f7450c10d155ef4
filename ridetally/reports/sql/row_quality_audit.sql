WITH checked AS (
    SELECT city_id,
           dteday IS NULL OR year(dteday) NOT IN (2011, 2012) AS bad_date,
           list_count([season, yr, mnth, hr, holiday, weekday, workingday, weathersit]) < 8 AS null_code,
           season NOT BETWEEN 1 AND 4 OR weathersit NOT BETWEEN 1 AND 4 OR mnth NOT BETWEEN 1 AND 12
               OR hr NOT BETWEEN 0 AND 23 OR weekday NOT BETWEEN 0 AND 6 OR yr NOT IN (0, 1)
               OR holiday NOT IN (0, 1) OR workingday NOT IN (0, 1) AS unknown_code,
           len(readings) < 4 AS missing_reading,
           list_min(readings) < 0 OR list_max(readings) > 1 AS reading_range,
           casual + registered + cnt IS NULL OR least(casual, registered, cnt) < 0 AS bad_count,
           cnt <> casual + registered AS count_mismatch,
           yr + 2011 <> year(dteday) OR mnth <> month(dteday) OR weekday <> dayofweek(dteday)
               AS calendar_mismatch
    FROM (
        SELECT *, [r FOR r IN [temp, atemp, hum, windspeed] IF NOT isnan(r)] AS readings
        FROM hourly_rentals
    )
)
SELECT city_id, rule, count(*) AS n_rows, count(*) FILTER (broken) AS n_broken
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (city_id))))
GROUP BY ALL
