SELECT station_id, dteday, hr,
       count(*) AS n_rows,
       count(DISTINCT (
           season, yr, mnth, holiday, weekday, workingday, weathersit, casual, registered, cnt,
           [if(isnan(r), NULL, r) FOR r IN [temp, atemp, hum, windspeed]])) AS n_versions,
       min(row_no) AS kept_row_no,
       first(cnt ORDER BY row_no) AS kept_cnt,
       first(cnt ORDER BY row_no DESC) AS last_cnt
FROM hourly_rentals
GROUP BY station_id, dteday, hr
HAVING n_versions > 1
