WITH signs AS (
    SELECT station_id, received_at AS last_heard,
           lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at,
           max(received_at) OVER () AS clock
    FROM (SELECT DISTINCT station_id, received_at FROM hourly_rentals)
)
SELECT station_id, last_heard, resumed_at,
       date_diff('microsecond', last_heard, coalesce(resumed_at, clock)) / 3600e6 AS silent_hours
FROM signs
WHERE silent_hours > 48
