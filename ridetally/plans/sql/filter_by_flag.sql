-- uses: hourly_features
SELECT row_no, station_id, dteday, hr, temp_celsius, atemp_celsius, humidity_pct, windspeed_kmh, cnt
FROM hourly_features
WHERE is_peak_hour AND NOT is_weekend
