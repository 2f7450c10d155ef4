-- uses: kept_rows
WITH days AS (
    SELECT station_id, dteday, sum(cnt) AS rentals
    FROM kept_rows WHERE dteday IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT station_id, year(dteday)::INT AS year, start_date,
           max(dteday) AS end_date,
           sum(rentals)::BIGINT AS total_rentals
    FROM (SELECT *, dteday - unnest(range(7))::INT AS start_date FROM days)
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT *
FROM spells
QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY total_rentals, start_date) = 1
