-- uses: kept_rows
SELECT city_id, dteday AS date, coalesce(sum(cnt), 0)::BIGINT AS total_rentals
FROM kept_rows
WHERE dteday IS NOT NULL
GROUP BY ALL
