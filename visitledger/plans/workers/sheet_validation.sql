WITH roster AS (
    SELECT r.*, max(row_id) OVER (PARTITION BY coalesce(new_payment_number, reporting_number)) AS winner
    FROM load_roster r
    LEFT JOIN load_crosswalk ON reporting_number = old_number
), cut_offs AS (
    SELECT e.*, max(row_id) FILTER (endline IS NOT NULL)
                OVER (PARTITION BY coalesce(new_payment_number, reporting_number)) AS winner
    FROM typed_endline_rows e
    LEFT JOIN load_crosswalk ON reporting_number = old_number
), changes AS (
    SELECT c.row_id, c.old_number IS NOT NULL AND last_number IS NOT NULL AS complete,
           new_payment_number <> last_number::VARCHAR AS moves_on,
           max(row_id) FILTER (last_number IS NOT NULL) OVER (PARTITION BY c.old_number) AS winner
    FROM crosswalk_rows c
    LEFT JOIN load_crosswalk x ON last_number::VARCHAR = x.old_number
    WHERE file_id IN (SELECT file_id FROM latest_snapshots WHERE prefix = 'number_changes/')
)
SELECT 'roster' AS sheet, row_id, 'no_number' AS problem FROM roster WHERE reporting_number IS NULL
UNION ALL SELECT 'roster', row_id, 'bad_date' FROM roster WHERE training_date IS NULL
UNION ALL SELECT 'roster', row_id, 'bad_arm' FROM roster WHERE coalesce(treat, -1) NOT IN (0, 1, 2, 3)
UNION ALL SELECT 'roster', row_id, 'no_supervisor' FROM roster WHERE phone_ps IS NULL
UNION ALL SELECT 'roster', row_id, 'no_district' FROM roster WHERE chw_district IS NULL
UNION ALL SELECT 'roster', row_id, 'superseded' FROM roster WHERE reporting_number IS NOT NULL AND row_id < winner
UNION ALL SELECT 'endline', row_id, 'no_number' FROM cut_offs WHERE reporting_number IS NULL
UNION ALL SELECT 'endline', row_id, 'bad_date' FROM cut_offs WHERE endline IS NULL
UNION ALL SELECT 'endline', row_id, 'superseded' FROM cut_offs
          WHERE reporting_number IS NOT NULL AND endline IS NOT NULL AND row_id < winner
UNION ALL SELECT 'crosswalk', row_id, 'no_number' FROM changes WHERE NOT complete
UNION ALL SELECT 'crosswalk', row_id, 'superseded' FROM changes WHERE complete AND row_id < winner
UNION ALL SELECT 'crosswalk', row_id, 'chained' FROM changes WHERE complete AND row_id = winner AND moves_on
