-- uses: kept_rows
WITH kept AS (
    SELECT station_id,
           CASE
               WHEN count(dteday) = 0 THEN 'no_dates'
               WHEN bool_or(year(dteday) NOT IN (2011, 2012)) THEN 'out_of_range'
               WHEN min(list_count([season, yr, mnth, hr, holiday, weekday, workingday, weathersit])) < 8
                   THEN 'null_code'
               ELSE 'success'
           END AS status,
           min(dteday) || ' to ' || max(dteday) AS dates,
           count(*) AS n_rows,
           count(DISTINCT dteday) AS n_days,
           count(DISTINCT year(dteday) * 100 + week(dteday)) AS n_weeks
    FROM kept_rows
    GROUP BY station_id
)
SELECT station_id, status, raw_records,
       if(status = 'success', dates, NULL) AS date_range,
       if(status = 'success', raw_records - n_rows, NULL) AS duplicates_removed,
       if(status = 'success', n_rows, NULL) AS full_records,
       if(status = 'success', n_days, NULL) AS daily_records,
       if(status = 'success', n_weeks, NULL) AS weekly_records
FROM kept
JOIN (SELECT station_id, count(*) AS raw_records FROM hourly_rentals GROUP BY ALL) USING (station_id)
