-- uses: hourly_features
SELECT city_id, year, week,
       min(dteday) AS week_start,
       max(dteday) AS week_end,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals
FROM hourly_features
WHERE dteday IS NOT NULL
GROUP BY city_id, year, week
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY total_rentals DESC, year, week) = 1
