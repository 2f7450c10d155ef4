-- uses: kept_rows
SELECT *,
       temp * 41 AS temp_celsius,
       atemp * 50 AS atemp_celsius,
       hum * 100 AS humidity_pct,
       windspeed * 67 AS windspeed_kmh,
       coalesce(hr BETWEEN 7 AND 9 OR hr BETWEEN 17 AND 19, false) AS is_peak_hour,
       coalesce(weekday IN (0, 6), false) AS is_weekend,
       CASE WHEN season > 0 THEN ['Spring', 'Summer', 'Fall', 'Winter'][season] END AS season_name,
       CASE WHEN weathersit > 0 THEN
           ['Clear/Partly Cloudy', 'Mist/Cloudy', 'Light Rain/Snow', 'Heavy Rain/Snow'][weathersit]
       END AS weather_desc,
       CASE WHEN weekday BETWEEN 0 AND 6 THEN dayname(DATE '2011-01-02' + weekday) END AS day_name,
       CASE WHEN mnth BETWEEN 1 AND 12 THEN monthname(make_date(2011, mnth, 1)) END AS month_name,
       year(dteday)::INT AS year,
       week(dteday)::INT AS week
FROM (
    SELECT * EXCLUDE (received_at) REPLACE (
        if(isnan(temp), NULL, temp) AS temp, if(isnan(atemp), NULL, atemp) AS atemp,
        if(isnan(hum), NULL, hum) AS hum, if(isnan(windspeed), NULL, windspeed) AS windspeed)
    FROM kept_rows
)
