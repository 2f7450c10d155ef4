-- uses: hourly_features
SELECT station_id, city_id, docks,
       count(cnt) AS peak_rows,
       quantile_cont(cnt::DOUBLE, 0.95) AS p95_rentals,
       if(docks > 0, count(*) FILTER (cnt > docks), NULL) AS hours_over,
       if(docks > 0, p95_rentals / docks, NULL) AS pressure
FROM stations
LEFT JOIN (SELECT station_id, cnt FROM hourly_features WHERE is_peak_hour) USING (station_id)
GROUP BY station_id, city_id, docks
