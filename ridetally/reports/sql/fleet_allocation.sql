-- uses: hourly_features
WITH claims AS (
    SELECT station_id, city_id,
           greatest(ceil(avg(cnt)), 0)::BIGINT AS demand,
           greatest(bikes, 0)::BIGINT AS current_bikes
    FROM stations
    LEFT JOIN (SELECT station_id, cnt FROM hourly_features WHERE is_peak_hour) USING (station_id)
    GROUP BY station_id, city_id, bikes
), quotas AS (
    SELECT *, fleet * demand // city_demand AS whole, fleet * demand % city_demand AS remainder
    FROM (
        SELECT *, sum(current_bikes) OVER city AS fleet, nullif(sum(demand) OVER city, 0) AS city_demand
        FROM claims
        WINDOW city AS (PARTITION BY city_id)
    )
), queue AS (
    SELECT *,
           row_number() OVER (PARTITION BY city_id ORDER BY remainder DESC, station_id) AS place,
           fleet - sum(whole) OVER (PARTITION BY city_id) AS leftover
    FROM quotas
)
SELECT station_id, city_id, demand, current_bikes,
       coalesce(whole + (place <= leftover)::INT, current_bikes)::BIGINT AS target_bikes
FROM queue
