-- uses: file_lines
SELECT file_id, header_ok,
       len(header)::INT AS n_columns,
       coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(header, name)], ','), '')
           AS missing_names,
       len([name FOR name IN header IF NOT list_contains(expected, name)])::INT AS n_unexpected,
       list_min([i FOR i IN range(1, 19) IF header[i] IS DISTINCT FROM expected[i]])::INT AS first_mismatch
FROM file_lines
