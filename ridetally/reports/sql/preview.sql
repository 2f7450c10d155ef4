-- uses: kept_rows, daily_summary, weekly_summary
SELECT station_id, 'hourly' AS dataset,
       (row_number() OVER (PARTITION BY station_id ORDER BY row_no))::INT AS position,
       dteday AS date, hr, cnt AS rentals
FROM kept_rows
QUALIFY position <= 5
UNION ALL
SELECT station_id, 'daily',
       (row_number() OVER (PARTITION BY station_id ORDER BY date))::INT AS position,
       date, NULL, total_rentals
FROM daily_summary
QUALIFY position <= 10
UNION ALL
SELECT station_id, 'weekly',
       (row_number() OVER (PARTITION BY station_id ORDER BY year, week))::INT AS position,
       week_start, NULL, total_rentals
FROM weekly_summary
QUALIFY position <= 10
