-- uses: kept_rows
SELECT city_id,
       count(*) AS n_rows,
       count(*) FILTER (delay > 24) AS over_1_day,
       count(*) FILTER (delay > 168) AS over_7_days,
       avg(delay) AS avg_delay_hours,
       max(delay) AS max_delay_hours
FROM (
    SELECT city_id, date_diff('microsecond', dteday + to_hours(hr + 1), received_at) / 3600e6 AS delay
    FROM kept_rows
    WHERE year(dteday) IN (2011, 2012) AND hr BETWEEN 0 AND 23
)
GROUP BY ALL
