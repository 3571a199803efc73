WITH objects AS MATERIALIZED (
    SELECT *, regexp_replace(payload, '("Value"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS numbers_as_sent
    FROM bus_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), entries AS (
    SELECT message_id, path, payload::JSON AS entry, numbers_as_sent::JSON AS spelled
    FROM objects
    WHERE signal_name = 'PropertiesChanged'
    UNION ALL
    SELECT message_id, unnest(json_keys(payload)), unnest(json_extract(payload, '$.*')),
           unnest(json_extract(numbers_as_sent, '$.*'))
    FROM objects
    WHERE signal_name = 'ItemsChanged' AND path = '/'
), typed AS (
    SELECT *, entry -> 'Value' AS content, json_type(entry, '$.Value') AS kind FROM entries
)
SELECT message_id, typed.path, vessel_id, event_time, sender,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN content::DOUBLE END AS value,
       kind = 'NULL' OR (kind = 'ARRAY' AND json_array_length(content) = 0) AS is_invalid,
       CASE WHEN json_type(entry, '$.Text') = 'VARCHAR' THEN entry ->> 'Text' END AS sent_text,
       coalesce(sent_text, CASE WHEN is_invalid THEN 'None' ELSE spelled ->> 'Value' END) AS shown_text
FROM typed JOIN objects USING (message_id)
WHERE kind IS NOT NULL
