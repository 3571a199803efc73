-- uses: file_headers
-- The non-empty data lines of every CSV file, split into fields that are null where missing.
WITH numbered AS (
    SELECT file_id, vessel_id, file_path, names, loads,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines FROM file_headers WHERE is_candidate)
)
SELECT *,
       list_transform(
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
                          lambda field: trim(regexp_replace(field, '^"([^"]*)"([^"]*)$', '\1\2'), ' ')),
           lambda field: CASE WHEN lower(field) NOT IN ('', 'nan') THEN field END) AS fields,
       CASE WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') THEN 'unclosed_quote'
            WHEN len(fields) > len(names) THEN 'surplus_fields' END AS shape_fault
FROM numbered
WHERE line_no > 1 AND line <> ''
