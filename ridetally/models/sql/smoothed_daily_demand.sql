-- uses: kept_rows
WITH RECURSIVE days AS MATERIALIZED (
    SELECT station_id, dteday AS date, sum(cnt)::BIGINT AS total_rentals,
           row_number() OVER (PARTITION BY station_id ORDER BY dteday) AS step
    FROM kept_rows
    WHERE dteday IS NOT NULL AND cnt IS NOT NULL
    GROUP BY station_id, dteday
), walk AS (
    SELECT *, NULL::DOUBLE AS expected, total_rentals::DOUBLE AS level,
           [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS offsets
    FROM days
    WHERE step = 1
    UNION ALL
    SELECT station_id, date, total_rentals, step, guess,
           level + 0.3 * (total_rentals - guess),
           [value + if(day = isodow(date), 0.1 * (total_rentals - guess), 0) FOR value, day IN offsets]
    FROM (
        SELECT days.*, level, offsets, level + offsets[isodow(days.date)] AS guess
        FROM walk
        JOIN days ON days.station_id = walk.station_id AND days.step = walk.step + 1
    )
)
SELECT station_id, date, total_rentals, expected, level
FROM walk
