WITH reported AS (
    SELECT DISTINCT station_id, dteday + to_hours(hr) AS starts
    FROM hourly_rentals
    WHERE year(dteday) IN (2011, 2012) AND hr BETWEEN 0 AND 23
)
SELECT station_id,
       previous + INTERVAL 1 HOUR AS gap_start,
       starts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, starts) - 1 AS missing_hours
FROM (SELECT *, lag(starts) OVER (PARTITION BY station_id ORDER BY starts) AS previous FROM reported)
WHERE missing_hours >= 6
