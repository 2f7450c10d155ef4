-- uses: daily_summary
SELECT station_id,
       count(value) AS n,
       avg(value) AS mean,
       stddev_samp(value) AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM (SELECT station_id, total_rentals::DOUBLE AS value FROM daily_summary)
GROUP BY ALL
