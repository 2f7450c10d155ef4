-- uses: hourly_features
SELECT station_id, year, week,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       coalesce(sum(casual), 0)::BIGINT AS casual_users,
       coalesce(sum(registered), 0)::BIGINT AS registered_users,
       avg(temp_celsius) AS avg_temp_celsius,
       avg(humidity_pct) AS avg_humidity_pct,
       avg(windspeed_kmh) AS avg_windspeed_kmh,
       min(dteday) AS week_start,
       max(dteday) AS week_end
FROM hourly_features
WHERE dteday IS NOT NULL
GROUP BY ALL
