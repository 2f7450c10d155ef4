-- uses: hourly_features, daily_summary, weekly_summary
WITH overall AS (
    SELECT station_id,
           count(*) AS n_rows,
           coalesce(sum(cnt), 0)::BIGINT AS total_rentals,
           100 * coalesce(sum(casual), 0) / nullif(sum(cnt), 0) AS casual_pct,
           100 * coalesce(sum(cnt) FILTER (is_peak_hour), 0) / nullif(sum(cnt), 0) AS peak_pct
    FROM hourly_features GROUP BY ALL
), by_day AS (
    SELECT station_id,
           count(*) AS n_days,
           first(date ORDER BY total_rentals DESC, date) AS busiest_date,
           first(date ORDER BY total_rentals, date) AS quietest_date
    FROM daily_summary GROUP BY ALL
), by_week AS (
    SELECT station_id,
           count(*) AS n_weeks,
           first(year ORDER BY total_rentals DESC, year, week) AS busiest_year,
           first(week ORDER BY total_rentals DESC, year, week) AS busiest_week
    FROM weekly_summary GROUP BY ALL
), by_hour AS (
    SELECT station_id, first(hr ORDER BY rentals DESC, hr) AS top_hour
    FROM (
        SELECT station_id, hr, coalesce(sum(cnt), 0) AS rentals
        FROM hourly_features WHERE hr IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT station_id, n_rows, total_rentals, coalesce(n_days, 0) AS n_days, coalesce(n_weeks, 0) AS n_weeks,
       busiest_date, quietest_date, busiest_year, busiest_week, top_hour, casual_pct, peak_pct
FROM overall
LEFT JOIN by_day USING (station_id)
LEFT JOIN by_week USING (station_id)
LEFT JOIN by_hour USING (station_id)
