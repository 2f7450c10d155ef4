-- uses: kept_rows
SELECT city_id,
       count(*) AS n_rows,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       avg(if(isnan(temp), NULL, temp) * 41) AS avg_temp_celsius,
       100 * coalesce(sum(casual), 0) / nullif(total_rentals, 0) AS casual_pct,
       100 * coalesce(sum(cnt) FILTER (hr IN (7, 8, 9, 17, 18, 19)), 0) / nullif(total_rentals, 0)
           AS peak_pct,
       max(received_at) AS last_received_at
FROM kept_rows
GROUP BY city_id
