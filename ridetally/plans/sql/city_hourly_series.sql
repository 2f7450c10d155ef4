-- uses: hourly_features
SELECT city_id, dteday AS date, hr,
       count(DISTINCT station_id) AS n_stations,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       coalesce(sum(casual), 0)::BIGINT AS casual_users,
       coalesce(sum(registered), 0)::BIGINT AS registered_users,
       avg(temp_celsius) AS avg_temp_celsius,
       avg(humidity_pct) AS avg_humidity_pct,
       avg(windspeed_kmh) AS avg_windspeed_kmh,
       first(weathersit ORDER BY n_alike DESC, weathersit) AS most_common_weather
FROM (
    SELECT *, count(weathersit) OVER (PARTITION BY city_id, dteday, hr, weathersit) AS n_alike
    FROM hourly_features
    WHERE dteday IS NOT NULL AND hr BETWEEN 0 AND 23
)
GROUP BY city_id, dteday, hr
