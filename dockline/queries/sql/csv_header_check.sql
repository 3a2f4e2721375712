WITH lines AS {{extract_lines}}, expected AS {{expected_headers}}, headers AS (
    SELECT file_id, file_name,
        count(*) FILTER (record_no > 0) AS record_count,
        coalesce(any_value(fields) FILTER (record_no = 0), []) AS names,
        (SELECT list(header) FROM expected) AS known,
        (SELECT list(header) FROM expected WHERE is_required) AS required
    FROM extract_files
    LEFT JOIN lines USING (file_id)
    GROUP BY file_id, file_name
)
SELECT file_id, file_name, record_count,
    array_to_string(list_sort(list_filter(required, lambda name: NOT list_contains(names, name))), '|')
        AS missing_headers,
    array_to_string(list_sort(list_filter(list_distinct(names), lambda name: NOT list_contains(known, name))), '|')
        AS extra_headers,
    list_has_all(names, required) AS is_loadable
FROM headers
