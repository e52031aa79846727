SELECT prefix, f.*,
       row_number() OVER (PARTITION BY prefix ORDER BY last_modified DESC, file_key DESC) - 1 AS age,
       count(*) OVER (PARTITION BY prefix) AS versions
FROM sheet_files f
JOIN (VALUES ('chw_database/'), ('end-dates/'), ('number_changes/')) p(prefix) ON starts_with(file_key, prefix)
