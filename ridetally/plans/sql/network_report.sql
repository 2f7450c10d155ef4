-- uses: hourly_features
WITH hours AS (
    SELECT *, coalesce(cnt, 0) AS rentals, nullif(sum(cnt) OVER (), 0) AS all_rentals
    FROM hourly_features
), days AS (
    SELECT strftime(dteday, '%Y-%m-%d') AS label, sum(rentals) AS value
    FROM hours WHERE dteday IS NOT NULL GROUP BY ALL
), day_types AS (
    SELECT dteday, is_weekend, sum(rentals) AS rentals FROM hours WHERE dteday IS NOT NULL GROUP BY ALL
), findings (section, label, value) AS (
    (SELECT 'busiest_day', label, value::DOUBLE FROM days ORDER BY value DESC, label LIMIT 1)
    UNION ALL (SELECT 'quietest_day', label, value FROM days ORDER BY value, label LIMIT 1)
    UNION ALL (
        SELECT 'busiest_week', printf('%04d-W%02d', year, week), sum(rentals)
        FROM hours WHERE dteday IS NOT NULL GROUP BY year, week ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL (
        SELECT 'top_hours', hr::VARCHAR, sum(rentals)
        FROM hours WHERE hr IS NOT NULL GROUP BY hr ORDER BY 3 DESC, hr LIMIT 5)
    UNION ALL SELECT 'weather', weather_desc, count(*) FROM hours GROUP BY weather_desc
    UNION ALL SELECT 'day_name_mean', day_name, avg(cnt) FROM hours GROUP BY day_name
    UNION ALL SELECT 'share_pct', season_name, 100 * sum(rentals) / max(all_rentals)
        FROM hours GROUP BY season_name
    UNION ALL SELECT 'share_pct', 'peak', 100 * sum(if(is_peak_hour, rentals, 0)) / max(all_rentals) FROM hours
    UNION ALL SELECT 'share_pct', 'casual', 100 * coalesce(sum(casual), 0) / max(all_rentals) FROM hours
    UNION ALL SELECT 'share_pct', 'registered', 100 * coalesce(sum(registered), 0) / max(all_rentals) FROM hours
    UNION ALL SELECT 'daily_mean', 'weekend', avg(rentals) FROM day_types WHERE is_weekend
    UNION ALL SELECT 'daily_mean', 'weekday', avg(rentals) FROM day_types WHERE NOT is_weekend
)
SELECT * FROM findings WHERE label IS NOT NULL
