SELECT station_id,
       stations.city_id AS registered_city_id,
       hourly_rentals.city_id AS reported_city_id,
       CASE
           WHEN reported_city_id IS NULL THEN 'never_reported'
           WHEN registered_city_id IS NULL THEN 'unregistered'
           ELSE 'other_city'
       END AS finding,
       count(row_no) AS n_rows
FROM stations
FULL JOIN hourly_rentals USING (station_id)
WHERE stations.city_id IS DISTINCT FROM hourly_rentals.city_id
GROUP BY 1, 2, 3
