-- uses: measure_values
SELECT row_no, measure, station_id, coalesce(n_donors, 0) AS n_donors, filled_value
FROM measure_values
LEFT JOIN (
    SELECT city_id, dteday, hr, measure, count(value) AS n_donors, median(value) AS filled_value
    FROM measure_values GROUP BY ALL
) USING (city_id, dteday, hr, measure)
WHERE value IS NULL
