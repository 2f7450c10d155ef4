-- uses: hourly_features
SELECT * EXCLUDE (is_peak_hour, is_weekend, season_name, weather_desc, day_name, month_name, year, week)
FROM hourly_features
WHERE station_id NOT IN (
    SELECT station_id
    FROM hourly_features
    WHERE list_count([season, yr, mnth, hr, holiday, weekday, workingday, weathersit]) < 8
)
