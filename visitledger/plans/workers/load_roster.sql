SELECT * EXCLUDE (file_id)
FROM typed_roster_rows
WHERE file_id IN (SELECT file_id FROM latest_snapshots WHERE prefix = 'chw_database/')
