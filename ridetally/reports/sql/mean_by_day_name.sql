-- uses: hourly_features
SELECT city_id, day_name,
       sum(cnt)::DOUBLE / count(cnt) AS avg_rentals,
       (row_number() OVER (PARTITION BY city_id ORDER BY avg_rentals DESC NULLS LAST, day_name))::INT
           AS position
FROM hourly_features
WHERE day_name IS NOT NULL
GROUP BY city_id, day_name
