-- uses: measure_values
SELECT station_id, measure, min(value) AS min_value, max(value) AS max_value
FROM measure_values
GROUP BY ALL
