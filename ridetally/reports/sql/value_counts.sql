-- uses: hourly_features
SELECT city_id, attribute, label,
       count(*) AS n_rows,
       (row_number() OVER (PARTITION BY city_id, attribute ORDER BY n_rows DESC, label))::INT AS position
FROM (
    SELECT city_id,
           unnest(['season_name', 'weather_desc']) AS attribute,
           unnest([season_name, weather_desc]) AS label
    FROM hourly_features
)
WHERE label IS NOT NULL
GROUP BY city_id, attribute, label
