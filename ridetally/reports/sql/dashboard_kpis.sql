-- uses: hourly_features
SELECT coalesce(sum(cnt), 0)::BIGINT AS total_rentals, avg(temp_celsius) AS avg_temp_celsius
FROM hourly_features
