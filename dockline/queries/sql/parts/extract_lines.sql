-- Every non-empty line of every extract with its fields, null if a quote isn't closed. Line 0 is the header.
WITH decoded AS (
    -- In Latin-1 each byte is the code point of the same number.
    SELECT file_id, list_aggregate(
        list_transform(regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INT)), 'string_agg', ''
    ) AS text
    FROM extract_files
), listed AS (
    SELECT file_id, list_filter(regexp_split_to_array(text, '\r?\n'), lambda line: line <> '') AS lines FROM decoded
), cut AS (
    SELECT file_id, record_no, raw_record,
        regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM (SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS raw_record FROM listed)
)
SELECT file_id, record_no, raw_record,
    CASE WHEN list_aggregate(written, 'string_agg', ',') = raw_record
        THEN list_transform(written, lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
    END AS fields
FROM cut
