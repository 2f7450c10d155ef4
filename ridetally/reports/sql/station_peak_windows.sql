-- uses: hourly_features
WITH totals AS (
    SELECT station_id, is_weekend, hr, sum(cnt) AS rentals
    FROM hourly_features WHERE hr BETWEEN 0 AND 23 GROUP BY ALL
), runs AS (
    SELECT station_id, is_weekend, first_hr,
           coalesce(sum(rentals) FILTER (hr BETWEEN first_hr AND first_hr + 2), 0)::BIGINT AS rentals
    FROM (SELECT *, unnest(range(0, 10) || range(12, 22))::INT AS first_hr FROM totals)
    GROUP BY station_id, is_weekend, first_hr
)
SELECT station_id, is_weekend,
       if(first_hr < 12, 'am', 'pm') AS half,
       first(first_hr ORDER BY rentals DESC, first_hr) AS start_hr,
       max(rentals) AS window_rentals,
       max(rentals) FILTER (first_hr IN (7, 17)) AS standard_rentals
FROM runs
GROUP BY ALL
