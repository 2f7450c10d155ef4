-- uses: apply_corrections
SELECT station_id, dteday AS date,
       count(*) AS n_rows,
       count(correction_id) AS corrected_rows,
       coalesce(sum(cnt), 0)::BIGINT AS total_rentals
FROM apply_corrections
WHERE dteday IS NOT NULL
GROUP BY ALL
