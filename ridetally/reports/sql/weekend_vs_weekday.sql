-- uses: hourly_features
SELECT city_id,
       count(*) FILTER (is_weekend) AS weekend_days,
       count(*) FILTER (NOT is_weekend) AS weekday_days,
       avg(rentals) FILTER (is_weekend) AS weekend_avg,
       avg(rentals) FILTER (NOT is_weekend) AS weekday_avg,
       (weekday_avg / nullif(weekend_avg, 0) - 1) * 100 AS difference_pct
FROM (
    SELECT city_id, is_weekend, dteday, coalesce(sum(cnt), 0)::BIGINT AS rentals
    FROM hourly_features WHERE dteday IS NOT NULL GROUP BY ALL
)
GROUP BY city_id
