-- uses: hourly_features
SELECT is_weekend, coalesce(sum(cnt), 0)::BIGINT AS total_rentals
FROM hourly_features
GROUP BY is_weekend
