-- uses: kept_rows
WITH versions AS (
    SELECT station_id, dteday, hr, false AS withdrawn, cnt, temp FROM kept_rows
    UNION ALL BY NAME
    SELECT DISTINCT station_id, dteday, hr, correction_id, issued_at, withdrawn,
           if(withdrawn, NULL, cnt) AS cnt, if(withdrawn, NULL, temp) AS temp
    FROM hourly_corrections
)
SELECT station_id, dteday, hr, (row_number() OVER in_effect)::INT AS version, correction_id, withdrawn,
       issued_at AS valid_from, lead(issued_at) OVER in_effect AS valid_to, cnt,
       if(isnan(temp), NULL, temp) * 41 AS temp_celsius,
       coalesce(cnt, 0) - coalesce(lag(cnt) OVER in_effect, 0) AS cnt_change
FROM versions
WHERE dteday IS NOT NULL AND hr IS NOT NULL
WINDOW in_effect AS (PARTITION BY station_id, dteday, hr ORDER BY issued_at NULLS FIRST, correction_id)
