-- uses: kept_rows, accepted_lines
WITH versions AS (
    SELECT station_id, dteday, hr, row_no, cnt,
           [season, yr, mnth, holiday, weekday, workingday, weathersit, casual, registered, cnt,
            nullif(temp, 'NaN'), nullif(atemp, 'NaN'), nullif(hum, 'NaN'), nullif(windspeed, 'NaN')]
               AS content
    FROM (FROM accepted_lines WHERE is_first UNION ALL BY NAME FROM kept_rows)
)
SELECT line.station_id,
       count(*) AS uploaded_hours,
       count(feed.row_no) AS shared_hours,
       count(feed.row_no) FILTER (line.content IS DISTINCT FROM feed.content) AS differing_hours,
       count(feed.row_no) FILTER (line.cnt IS DISTINCT FROM feed.cnt) AS differing_counts,
       coalesce(sum(feed.cnt), 0)::BIGINT AS feed_rentals,
       coalesce(sum(line.cnt) FILTER (feed.row_no IS NOT NULL), 0)::BIGINT AS uploaded_rentals
FROM (FROM versions WHERE row_no IS NULL) AS line
LEFT JOIN (FROM versions WHERE row_no IS NOT NULL) AS feed
       ON line.station_id = feed.station_id
      AND line.dteday IS NOT DISTINCT FROM feed.dteday
      AND line.hr IS NOT DISTINCT FROM feed.hr
GROUP BY line.station_id
