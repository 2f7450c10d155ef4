-- uses: daily_summary, weekly_summary
SELECT station_id, grain,
       count(*) AS n_periods,
       sum(rentals)::BIGINT AS total_rentals,
       sum(rentals) / count(*) AS avg_rentals
FROM (
    SELECT station_id, 'daily' AS grain, total_rentals AS rentals FROM daily_summary
    UNION ALL
    SELECT station_id, 'weekly', total_rentals FROM weekly_summary
)
GROUP BY ALL
