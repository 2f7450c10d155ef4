-- uses: accepted_rows
SELECT station_id,
       count(*) AS hourly_rows,
       count(DISTINCT dteday) AS daily_rows,
       count(DISTINCT year * 100 + week) AS weekly_rows,
       coalesce(sum(cnt), 0)::BIGINT AS hourly_rentals,
       coalesce(sum(cnt) FILTER (dteday IS NULL), 0)::BIGINT AS undated_rentals,
       coalesce(sum(cnt) FILTER (dteday IS NOT NULL), 0)::BIGINT AS daily_rentals,
       coalesce(sum(cnt) FILTER (dteday IS NOT NULL), 0)::BIGINT AS weekly_rentals
FROM accepted_rows
GROUP BY station_id
