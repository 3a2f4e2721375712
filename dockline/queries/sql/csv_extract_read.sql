SELECT * EXCLUDE (raw_record, form_fault)
FROM {{extract_records}}
WHERE form_fault IS NULL
