-- uses: kept_rows
SELECT hr, coalesce(sum(cnt), 0)::BIGINT AS total_rentals
FROM kept_rows
WHERE hr IS NOT NULL
GROUP BY hr
