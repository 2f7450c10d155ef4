-- uses: accepted_lines
WITH files AS (
    SELECT station_id,
           count(*) FILTER (status = 'success') AS files_accepted,
           count(*) FILTER (status <> 'success') AS files_rejected
    FROM extract_and_validate GROUP BY ALL
)
SELECT station_id, files_accepted, files_rejected,
       count(line_no) AS lines_read,
       count(*) FILTER (is_first) AS rows_stored,
       coalesce(sum(cnt) FILTER (is_first), 0)::BIGINT AS total_rentals
FROM files
LEFT JOIN accepted_lines USING (station_id)
GROUP BY ALL
