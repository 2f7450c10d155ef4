-- uses: kept_rows
SELECT row_no, station_id, station_name, city_name, dteday, hr, cnt, docks
FROM kept_rows
JOIN stations USING (station_id)
LEFT JOIN cities ON cities.city_id = kept_rows.city_id
WHERE docks > 0 AND cnt > docks
