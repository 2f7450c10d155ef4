-- uses: kept_rows
SELECT city_id, dteday AS date,
       count(*) FILTER (on_time) AS on_time_rows,
       coalesce(sum(cnt) FILTER (on_time), 0)::BIGINT AS on_time_rentals,
       count(*) FILTER (NOT on_time) AS late_rows,
       coalesce(sum(cnt) FILTER (NOT on_time), 0)::BIGINT AS late_rentals
FROM (SELECT *, received_at < dteday + INTERVAL 72 HOUR AS on_time FROM kept_rows)
WHERE dteday IS NOT NULL
GROUP BY ALL
