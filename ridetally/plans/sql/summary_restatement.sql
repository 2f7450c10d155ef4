-- uses: kept_rows, apply_corrections
WITH old_days AS (
    SELECT station_id, dteday, count(*) AS n_rows, coalesce(sum(cnt), 0)::BIGINT AS old_total
    FROM kept_rows WHERE dteday IS NOT NULL GROUP BY ALL
), new_days AS (
    SELECT station_id, dteday, count(*) AS n_rows, coalesce(sum(cnt), 0)::BIGINT AS new_total
    FROM apply_corrections WHERE dteday IS NOT NULL GROUP BY ALL
)
SELECT station_id, dteday AS date,
       CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       coalesce(old_days.n_rows, 0) AS old_rows,
       coalesce(new_days.n_rows, 0) AS new_rows,
       old_total, new_total
FROM old_days
FULL JOIN new_days USING (station_id, dteday)
WHERE old_rows <> new_rows OR old_total <> new_total
