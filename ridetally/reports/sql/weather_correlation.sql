-- uses: measure_values
SELECT city_id, measure, target,
       count(value + rentals) AS n,
       CASE
           WHEN count(DISTINCT value) FILTER (rentals IS NOT NULL) > 1
               AND count(DISTINCT rentals) FILTER (value IS NOT NULL) > 1
           THEN corr(value, rentals)
       END AS correlation
FROM (
    SELECT city_id, measure, value,
           unnest(['casual', 'registered', 'cnt']) AS target,
           unnest([casual, registered, cnt]) AS rentals
    FROM measure_values
)
GROUP BY city_id, measure, target
