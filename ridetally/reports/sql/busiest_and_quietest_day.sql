-- uses: city_days
SELECT city_id,
       first(date ORDER BY total_rentals DESC, date) AS busiest_date,
       max(total_rentals) AS busiest_total,
       first(date ORDER BY total_rentals, date) AS quietest_date,
       min(total_rentals) AS quietest_total
FROM city_days
GROUP BY ALL
