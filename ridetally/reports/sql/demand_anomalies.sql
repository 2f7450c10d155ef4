-- uses: hourly_features
WITH counted AS (
    SELECT * FROM hourly_features WHERE dteday IS NOT NULL AND hr BETWEEN 0 AND 23 AND cnt IS NOT NULL
), medians AS (
    SELECT station_id, hr, is_weekend, median(cnt::DOUBLE) AS typical
    FROM counted GROUP BY ALL HAVING count(*) >= 10
), spreads AS (
    SELECT station_id, hr, is_weekend, typical, greatest(median(abs(cnt - typical)), 1) AS spread
    FROM counted JOIN medians USING (station_id, hr, is_weekend)
    GROUP BY station_id, hr, is_weekend, typical
)
SELECT row_no, station_id, dteday, hr, cnt, typical, spread, (cnt - typical) / spread AS score
FROM counted
JOIN spreads USING (station_id, hr, is_weekend)
WHERE abs(cnt - typical) > 6 * spread
