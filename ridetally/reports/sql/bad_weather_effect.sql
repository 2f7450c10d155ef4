-- uses: hourly_features
WITH counted AS (
    SELECT *, date_trunc('month', dteday) AS month
    FROM hourly_features
    WHERE dteday IS NOT NULL AND hr BETWEEN 0 AND 23 AND cnt IS NOT NULL
), clear AS (
    SELECT station_id, hr, month, is_weekend, avg(cnt) AS usual
    FROM counted WHERE weathersit = 1 GROUP BY ALL
)
SELECT city_id, weathersit,
       count(*) AS n_rows,
       sum(cnt)::BIGINT AS actual,
       sum(usual) AS expected,
       actual / nullif(expected, 0) AS demand_ratio
FROM counted
JOIN clear USING (station_id, hr, month, is_weekend)
WHERE weathersit IN (2, 3, 4)
GROUP BY city_id, weathersit
