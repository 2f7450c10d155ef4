-- uses: measure_values
WITH stuck_days AS (
    SELECT station_id, measure, dteday, min(value) AS stuck_value, count(value) AS n
    FROM measure_values
    WHERE dteday IS NOT NULL
    GROUP BY ALL
    HAVING n >= 12 AND count(DISTINCT value) = 1
), marked AS (
    SELECT *, lag(dteday) OVER sensor IS DISTINCT FROM dteday - 1 AS starts_run
    FROM stuck_days
    WINDOW sensor AS (PARTITION BY station_id, measure, stuck_value ORDER BY dteday)
), runs AS (
    SELECT *, max(dteday) FILTER (starts_run) OVER sensor AS first_date
    FROM marked
    WINDOW sensor AS (PARTITION BY station_id, measure, stuck_value ORDER BY dteday)
)
SELECT station_id, measure, stuck_value, first_date,
       max(dteday) AS last_date,
       sum(n)::BIGINT AS n_readings
FROM runs
GROUP BY ALL
