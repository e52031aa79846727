SELECT old_number::VARCHAR AS old_number, arg_max(last_number, row_id)::VARCHAR AS new_payment_number
FROM crosswalk_rows
WHERE file_id IN (SELECT file_id FROM latest_snapshots WHERE prefix = 'number_changes/')
  AND old_number IS NOT NULL AND last_number IS NOT NULL
GROUP BY old_number
