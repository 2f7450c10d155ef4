-- uses: refresh_resume
-- What a full refresh reports, apart from the sizes of its files.
SELECT unnest(['hourly', 'daily', 'weekly']) AS dataset,
       coalesce(unnest([sum(hourly_rows), sum(daily_rows), sum(weekly_rows)]), 0)::BIGINT AS n_rows,
       count(*) AS n_stations,
       coalesce(unnest([sum(hourly_rentals), sum(daily_rentals), sum(weekly_rentals)]), 0)::BIGINT
           AS total_rentals
FROM refresh_resume
