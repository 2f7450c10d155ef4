-- uses: hourly_features
SELECT city_id,
       coalesce(sum(cnt) FILTER (is_peak_hour), 0)::BIGINT AS peak_rentals,
       coalesce(sum(cnt) FILTER (NOT is_peak_hour), 0)::BIGINT AS off_peak_rentals,
       100 * peak_rentals / nullif(peak_rentals + off_peak_rentals, 0) AS peak_pct
FROM hourly_features
GROUP BY city_id
