-- uses: kept_rows
WITH grid AS (
    SELECT *, unnest(range(24))::INT AS hr
    FROM (SELECT city_id, unnest(range(7))::INT AS weekday FROM (SELECT DISTINCT city_id FROM kept_rows))
)
SELECT city_id, weekday, hr,
       count(row_no) AS n_rows,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       avg(cnt) AS avg_rentals
FROM grid
LEFT JOIN kept_rows USING (city_id, weekday, hr)
GROUP BY ALL
