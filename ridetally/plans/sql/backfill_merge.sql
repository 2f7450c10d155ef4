-- uses: kept_rows, accepted_lines
WITH offered AS (
    SELECT line.*, line.is_first AND stored.row_no IS NULL AS inserted
    FROM accepted_lines AS line
    LEFT JOIN kept_rows AS stored
        ON stored.station_id = line.station_id
        AND stored.dteday = line.dteday
        AND stored.hr IS NOT DISTINCT FROM line.hr
    WHERE line.dteday IS NOT NULL
), stored_days AS (
    SELECT station_id, dteday, count(*) AS n_rows, sum(cnt) AS rentals FROM kept_rows GROUP BY ALL
)
SELECT station_id, dteday AS date,
       count(*) AS lines_offered,
       count(*) FILTER (inserted) AS rows_inserted,
       count(*) FILTER (inserted) + coalesce(max(n_rows), 0) AS rows_after,
       (coalesce(sum(cnt) FILTER (inserted), 0) + coalesce(max(rentals), 0))::BIGINT AS total_rentals
FROM offered
LEFT JOIN stored_days USING (station_id, dteday)
GROUP BY station_id, dteday
