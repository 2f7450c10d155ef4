-- The first row of every station hour.
SELECT *
FROM hourly_rentals
QUALIFY row_number() OVER (PARTITION BY station_id, dteday, hr ORDER BY row_no) = 1
