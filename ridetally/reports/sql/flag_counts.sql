-- uses: hourly_features
SELECT city_id, flag,
       count(*) AS n_rows,
       count(*) FILTER (flagged) AS n_flagged,
       100 * n_flagged / n_rows AS flagged_pct
FROM (
    SELECT city_id,
           unnest(['is_peak_hour', 'is_weekend']) AS flag,
           unnest([is_peak_hour, is_weekend]) AS flagged
    FROM hourly_features
)
GROUP BY city_id, flag
