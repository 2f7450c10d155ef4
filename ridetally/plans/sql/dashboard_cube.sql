-- uses: hourly_features
SELECT city_id,
       coalesce(period, 'all') AS month,
       coalesce(weather, 'all') AS weather_desc,
       coalesce(season, 'all') AS season_name,
       count(*) AS n_rows,
       count(DISTINCT station_id) AS n_stations,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       avg(temp_celsius) AS avg_temp_celsius
FROM (
    SELECT city_id, station_id, cnt, temp_celsius,
           coalesce(strftime(dteday, '%Y-%m'), 'unknown') AS period,
           coalesce(weather_desc, 'unknown') AS weather,
           coalesce(season_name, 'unknown') AS season
    FROM hourly_features
)
GROUP BY CUBE (city_id, period, weather, season)
HAVING count(*) > 0
