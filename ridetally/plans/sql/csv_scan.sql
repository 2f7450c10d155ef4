-- uses: parsed_lines
SELECT * EXCLUDE (city_id, well_formed)
FROM parsed_lines
WHERE well_formed
