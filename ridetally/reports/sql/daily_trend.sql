-- uses: city_days
SELECT today.city_id, today.date, today.total_rentals,
       avg(past.total_rentals) FILTER (today.date - past.date < 7) AS avg_7d,
       (sum(past.total_rentals) FILTER (year(past.date) = year(today.date)))::BIGINT AS year_to_date,
       max(past.total_rentals) FILTER (today.date - past.date = 7) AS week_before
FROM city_days AS today
JOIN city_days AS past ON past.city_id = today.city_id AND past.date <= today.date
GROUP BY ALL
