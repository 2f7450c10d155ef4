-- uses: hourly_features, run_metrics
-- The hourly rows of the stations that a refresh accepts.
SELECT *
FROM hourly_features
WHERE station_id IN (SELECT station_id FROM run_metrics WHERE status = 'success')
