-- uses: hourly_features
SELECT station_id, dteday AS date,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       coalesce(sum(casual), 0)::BIGINT AS casual_users,
       coalesce(sum(registered), 0)::BIGINT AS registered_users,
       avg(temp_celsius) AS avg_temp_celsius,
       avg(humidity_pct) AS avg_humidity_pct,
       avg(windspeed_kmh) AS avg_windspeed_kmh,
       first(weathersit ORDER BY n_alike DESC, weathersit) AS most_common_weather,
       count(*) FILTER (is_peak_hour) AS peak_hours_count,
       bool_or(is_weekend) AS is_weekend
FROM (
    SELECT *, count(weathersit) OVER (PARTITION BY station_id, dteday, weathersit) AS n_alike
    FROM hourly_features
    WHERE dteday IS NOT NULL
)
GROUP BY station_id, dteday
