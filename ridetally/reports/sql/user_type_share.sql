-- uses: kept_rows
SELECT city_id,
       coalesce(sum(casual), 0)::BIGINT AS casual_users,
       coalesce(sum(registered), 0)::BIGINT AS registered_users,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
       100 * casual_users / nullif(total_rentals, 0) AS casual_pct,
       100 * registered_users / nullif(total_rentals, 0) AS registered_pct
FROM kept_rows
GROUP BY city_id
