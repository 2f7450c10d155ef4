-- uses: hourly_features
WITH weeks AS (
    SELECT station_id, isoyear(dteday)::INT AS iso_year, week,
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
)
SELECT weeks.*,
       100 * (weeks.total_rentals - earlier.total_rentals) / nullif(earlier.total_rentals, 0) AS change_pct
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.station_id = weeks.station_id
    AND date_trunc('week', earlier.week_start + 7) = date_trunc('week', weeks.week_start)
