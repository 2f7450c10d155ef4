-- uses: hourly_features
WITH boxes AS (
    SELECT city_id, weather_desc,
           count(*) AS n,
           quantile_cont(cnt::DOUBLE, 0.25) AS p25,
           quantile_cont(cnt::DOUBLE, 0.5) AS p50,
           quantile_cont(cnt::DOUBLE, 0.75) AS p75
    FROM hourly_features
    WHERE cnt IS NOT NULL AND weather_desc IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, weather_desc, n, p25, p50, p75,
       min(cnt) FILTER (inside) AS whisker_low,
       max(cnt) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT boxes.*, cnt, cnt BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM boxes JOIN hourly_features USING (city_id, weather_desc)
)
GROUP BY ALL
