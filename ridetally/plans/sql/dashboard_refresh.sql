-- uses: hourly_features
SELECT city_id, panel, label,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       avg(temp_celsius) AS avg_temp_celsius
FROM (
    SELECT city_id, cnt, temp_celsius,
           unnest(['kpi', 'hour', 'season', 'day_type']) AS panel,
           unnest(['all', hr::VARCHAR, season_name, if(is_weekend, 'weekend', 'weekday')]) AS label
    FROM hourly_features
)
WHERE label IS NOT NULL
GROUP BY ALL
