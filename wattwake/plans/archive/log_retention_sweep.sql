SELECT file_id, vessel_id, file_path, cutoff,
       CASE WHEN NOT contains(file_path, '/') AND starts_with(file_path, 'log_') AND ends_with(file_path, '.csv')
                 AND modified_at < cutoff THEN 'delete' ELSE 'keep' END AS action
FROM log_files
LEFT JOIN (SELECT vessel_id, max(ended_at) - INTERVAL 30 DAY AS cutoff
           FROM logger_runs WHERE clean_stop GROUP BY vessel_id) USING (vessel_id)
