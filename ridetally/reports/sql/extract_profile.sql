SELECT station_id,
       count(*) AS records,
       count(*) - count(dteday) AS undated_rows,
       count(*) FILTER (year(dteday) NOT IN (2011, 2012)) AS rows_out_of_range,
       min(dteday) AS first_date,
       max(dteday) AS last_date,
       first_date IS NOT NULL AND rows_out_of_range = 0 AS date_range_ok,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       avg(cnt) AS avg_rentals
FROM hourly_rentals
GROUP BY station_id
