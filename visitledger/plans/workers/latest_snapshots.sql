SELECT prefix, file_id, file_key, last_modified, versions FROM sheet_versions WHERE age = 0
