-- uses: hourly_features
SELECT *,
       (row_number() OVER (PARTITION BY city_id ORDER BY total_rentals DESC, season_name))::INT AS position
FROM (
    SELECT city_id, season_name,
           coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
           100 * total_rentals / nullif(sum(sum(cnt)) OVER (PARTITION BY city_id), 0) AS share_pct
    FROM hourly_features
    GROUP BY city_id, season_name
)
WHERE season_name IS NOT NULL
