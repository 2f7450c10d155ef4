-- uses: hourly_features, daily_summary, weekly_summary
WITH figures AS (
    SELECT 'total_rentals casual_users registered_users '
           || 'avg_temp_celsius avg_humidity_pct avg_windspeed_kmh' AS listed
), datasets (dataset, n_rows, listed) AS (
    SELECT 'hourly', count(*),
           'row_no city_id station_id instant dteday season yr mnth hr holiday weekday workingday '
           || 'weathersit temp atemp hum windspeed casual registered cnt temp_celsius atemp_celsius '
           || 'humidity_pct windspeed_kmh is_peak_hour is_weekend season_name weather_desc day_name '
           || 'month_name year week'
    FROM hourly_features
    UNION ALL
    SELECT 'daily', count(*),
           'station_id date ' || (FROM figures) || ' most_common_weather peak_hours_count is_weekend'
    FROM daily_summary
    UNION ALL
    SELECT 'weekly', count(*), 'station_id year week ' || (FROM figures) || ' week_start week_end'
    FROM weekly_summary
)
SELECT dataset,
       generate_subscripts(names, 1)::INT AS position,
       unnest(names) AS column_name,
       n_rows,
       len(names)::INT AS n_columns
FROM (SELECT *, string_split(listed, ' ') AS names FROM datasets)
