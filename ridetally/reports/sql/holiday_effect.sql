-- uses: kept_rows
WITH counts AS (
    SELECT city_id, station_id, hr, date_trunc('month', dteday) AS month, holiday,
           unnest(['casual', 'registered', 'cnt']) AS target,
           unnest([casual, registered, cnt]) AS rentals
    FROM kept_rows
    WHERE dteday IS NOT NULL AND hr BETWEEN 0 AND 23 AND weekday BETWEEN 1 AND 5
), ordinary AS (
    SELECT station_id, hr, month, target, avg(rentals) AS usual
    FROM counts WHERE holiday = 0 AND rentals IS NOT NULL GROUP BY ALL
)
SELECT city_id, target,
       count(*) AS holiday_rows,
       sum(rentals)::BIGINT AS actual,
       sum(usual) AS expected,
       actual / nullif(expected, 0) AS demand_ratio
FROM counts
JOIN ordinary USING (station_id, hr, month, target)
WHERE holiday = 1 AND rentals IS NOT NULL
GROUP BY city_id, target
