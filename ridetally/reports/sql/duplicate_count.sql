SELECT station_id,
       sum(copies)::BIGINT AS raw_records,
       (sum(copies) - count(*))::BIGINT AS duplicates,
       max(copies) AS most_copies
FROM (SELECT station_id, dteday, hr, count(*) AS copies FROM hourly_rentals GROUP BY ALL)
GROUP BY station_id
