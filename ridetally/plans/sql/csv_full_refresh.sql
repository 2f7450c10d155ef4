-- uses: accepted_lines
SELECT station_id, year(dteday)::INT AS year, week(dteday)::INT AS week,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       coalesce(sum(casual), 0)::BIGINT AS casual_users,
       coalesce(sum(registered), 0)::BIGINT AS registered_users,
       avg(temp * 41) AS avg_temp_celsius,
       avg(hum * 100) AS avg_humidity_pct,
       avg(windspeed * 67) AS avg_windspeed_kmh,
       min(dteday) AS week_start,
       max(dteday) AS week_end
FROM accepted_lines
WHERE is_first AND dteday IS NOT NULL
GROUP BY ALL
