WITH typed AS (
    SELECT *, ltrim(regexp_replace(original_entry.service_date, '[^0-9]+', '.', 'g'), '.') AS dotted,
           CASE WHEN regexp_full_match(dotted, '\d\d?\.\d\d?\.\d{4}') AND dotted NOT LIKE '%0000'
                THEN try_strptime(dotted, '%d.%m.%Y') END AS visit,
           if(original_entry IS NULL, service_date, NULL) AS new_date,
           CASE WHEN original_entry IS NULL THEN service_time
                WHEN visit IS NULL OR visit > original_entry.report_date THEN original_entry.report_date
                ELSE visit END AS new_time
    FROM legacy_messages
)
SELECT legacy_id, new_date AS service_date, new_time AS service_time, code,
       new_date IS DISTINCT FROM t.service_date OR new_time IS DISTINCT FROM t.service_time AS changed
FROM typed t
