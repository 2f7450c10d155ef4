-- uses: hourly_features
SELECT city_id, window_start,
       count(*) AS n_rows,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       avg(temp_celsius) AS avg_temp_celsius
FROM (
    SELECT *, dteday + to_hours(hr // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM hourly_features
    WHERE year IN (2011, 2012) AND hr BETWEEN 0 AND 23
)
GROUP BY ALL
