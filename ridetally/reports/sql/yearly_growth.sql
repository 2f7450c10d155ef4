-- uses: kept_rows
WITH counted AS (
    SELECT city_id, station_id, year(dteday) AS year, month(dteday)::INT AS month, day(dteday) AS day,
           hr, cnt
    FROM kept_rows
    WHERE year(dteday) IN (2011, 2012) AND cnt IS NOT NULL
), totals AS (
    SELECT city_id, month,
           (sum(cnt) FILTER (year = 2011))::BIGINT AS total_2011,
           (sum(cnt) FILTER (year = 2012))::BIGINT AS total_2012
    FROM counted GROUP BY ALL
), pairs AS (
    SELECT city_id, month, count(*) AS n, sum(earlier.cnt) AS before, sum(later.cnt) AS after
    FROM counted AS earlier
    JOIN counted AS later USING (city_id, station_id, month, day, hr)
    WHERE earlier.year = 2011 AND later.year = 2012
    GROUP BY ALL
)
SELECT totals.*,
       100 * (total_2012 - total_2011) / nullif(total_2011, 0) AS growth_pct,
       coalesce(n, 0) AS matched_hours,
       100 * (after - before) / nullif(before, 0) AS like_for_like_pct
FROM totals
LEFT JOIN pairs USING (city_id, month)
