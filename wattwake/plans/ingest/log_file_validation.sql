-- uses: file_headers
WITH judged AS (
    SELECT *,
           CASE WHEN contains(file_path, '/') THEN 'in_subfolder'
                WHEN NOT is_candidate THEN 'not_csv'
                WHEN content IS NULL THEN 'unreadable'
                WHEN content = '' THEN 'empty'
                WHEN len(absent) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS status
    FROM file_headers
)
SELECT file_id, vessel_id, file_path, status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns,
       CASE WHEN bool_or(status = 'ok') OVER folder THEN 'ok'
            WHEN bool_and(status IN ('in_subfolder', 'not_csv')) OVER folder THEN 'no_csv'
            ELSE 'none_valid' END AS folder_status
FROM judged
WINDOW folder AS (PARTITION BY vessel_id)
