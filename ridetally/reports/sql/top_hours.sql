-- uses: kept_rows
SELECT city_id,
       (row_number() OVER (PARTITION BY city_id ORDER BY total_rentals DESC, hr))::INT AS position,
       hr, total_rentals
FROM (
    SELECT city_id, hr, coalesce(sum(cnt), 0)::BIGINT AS total_rentals
    FROM kept_rows WHERE hr IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 5
