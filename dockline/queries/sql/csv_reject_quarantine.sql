WITH records AS {{extract_records}}, cells AS (
    SELECT file_id, record_no, column_name, text, kind, width,
        CASE kind
            WHEN 'bigint' THEN try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'smallint' THEN try_cast(text AS SMALLINT) IS NOT NULL
            WHEN 'tinyint' THEN try_cast(text AS TINYINT) IS NOT NULL
            WHEN 'decimal(6,4)' THEN abs(try_cast(text AS DECIMAL(38, 4))) < 100
            WHEN 'decimal(10,6)' THEN abs(try_cast(text AS DECIMAL(38, 6))) < 10000
            WHEN 'decimal(10,2)' THEN abs(try_cast(text AS DECIMAL(38, 2))) < 100000000
            WHEN 'decimal(12,2)' THEN abs(try_cast(text AS DECIMAL(38, 2))) < 10000000000
        END AND regexp_full_match(text, if(kind LIKE 'decimal%', '[+-]?\d+(\.\d+)?', '[+-]?\d+')) AS is_number
    FROM records UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (file_id, record_no, raw_record, form_fault)))
    )
    JOIN {{expected_headers}} USING (column_name)
    WHERE form_fault IS NULL AND is_required
), faults AS (
    SELECT file_id, record_no, column_name,
        CASE
            WHEN kind NOT IN ('text', 'date') AND text IS NOT NULL AND is_number IS NOT TRUE THEN 1
            WHEN length(text) > width THEN 2
            WHEN column_name IN ('order_item_id', 'order_id') AND text IS NULL THEN 3
        END AS fault
    FROM cells
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, record_no ORDER BY fault, column_name) = 1
)
SELECT file_id, record_no, coalesce(form_fault, ['bad_number', 'too_long', 'missing_id'][fault]) AS reason,
    column_name, raw_record
FROM records
LEFT JOIN faults USING (file_id, record_no)
WHERE reason IS NOT NULL
