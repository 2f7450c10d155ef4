-- uses: hourly_features
WITH sent AS (
    SELECT station_id, dteday, hr, row_no, cnt, temp_celsius
    FROM hourly_features
    WHERE dteday IS NOT NULL AND hr BETWEEN 0 AND 23
), grid AS (
    SELECT *, (dteday - DATE '1970-01-01') * 24 + hr AS t
    FROM (SELECT *, unnest(range(24))::INT AS hr FROM (SELECT DISTINCT station_id, dteday FROM sent))
    LEFT JOIN sent USING (station_id, dteday, hr)
), known AS (
    SELECT station_id, t, temp_celsius AS value FROM grid WHERE temp_celsius IS NOT NULL
)
SELECT grid.station_id, dteday, hr,
       row_no IS NULL AS is_added,
       if(row_no IS NULL, 0, cnt) AS cnt,
       coalesce(temp_celsius, CASE WHEN later.t - earlier.t <= 12 THEN
           earlier.value + (later.value - earlier.value) * (grid.t - earlier.t) / (later.t - earlier.t)
       END) AS temp_celsius
FROM grid
ASOF LEFT JOIN known AS earlier ON earlier.station_id = grid.station_id AND grid.t > earlier.t
ASOF LEFT JOIN known AS later ON later.station_id = grid.station_id AND grid.t < later.t
