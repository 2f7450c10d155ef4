-- uses: hourly_features
-- One row per hourly row and weather measure.
SELECT row_no, city_id, station_id, dteday, hr, casual, registered, cnt,
       unnest(['temp_celsius', 'atemp_celsius', 'humidity_pct', 'windspeed_kmh']) AS measure,
       unnest([temp_celsius, atemp_celsius, humidity_pct, windspeed_kmh]) AS value
FROM hourly_features
