-- The rows of the latest endline, incomplete ones included.
SELECT row_id, chw_phone AS reporting_number,
       CASE WHEN regexp_full_match(endline, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND endline NOT LIKE '0000%'
            THEN try_cast(endline AS TIMESTAMP) END AS endline
FROM endline_rows
WHERE file_id IN (SELECT file_id FROM latest_snapshots WHERE prefix = 'end-dates/')
