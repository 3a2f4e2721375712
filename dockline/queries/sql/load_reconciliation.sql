WITH outcomes AS (
    SELECT file_id, sales,
        if(row_number() OVER (PARTITION BY order_item_id ORDER BY file_id, record_no) = 1, 'loaded', 'repeated')
            AS outcome
    FROM {{csv_type_conformance}}
    UNION ALL
    SELECT file_id, NULL, 'rejected' FROM {{csv_reject_quarantine}}
)
SELECT file_id,
    count(outcome) AS records,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    coalesce(sum(sales) FILTER (outcome = 'loaded'), 0) AS loaded_sales,
    coalesce(sum(sales) FILTER (outcome = 'repeated'), 0) AS repeated_sales
FROM extract_files
LEFT JOIN outcomes USING (file_id)
GROUP BY file_id
