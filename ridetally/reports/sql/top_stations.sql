-- uses: kept_rows
WITH monthly AS (
    SELECT city_id, date_trunc('month', dteday)::DATE AS month, station_id,
           coalesce(sum(cnt), 0)::BIGINT AS total_rentals
    FROM kept_rows WHERE dteday IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *,
           (row_number() OVER (PARTITION BY city_id, month ORDER BY total_rentals DESC, station_id))::INT
               AS position,
           100 * total_rentals / nullif(sum(total_rentals) OVER (PARTITION BY city_id, month), 0)
               AS share_pct
    FROM monthly
)
SELECT ranked.city_id, month, position, area_name, city_name, station_id, station_name,
       total_rentals, share_pct
FROM ranked
LEFT JOIN stations USING (station_id)
LEFT JOIN cities ON cities.city_id = ranked.city_id
WHERE position <= 3
