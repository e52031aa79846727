SELECT page_id, item_no, item ->> '$.response_id' AS response_id,
       CASE WHEN regexp_full_match(item ->> '$.submitted_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(item ->> '$.submitted_at', '%Y-%m-%dT%H:%M:%SZ') END AS submitted_at,
       item ->> '$.hidden.workerphone' AS workerphone, item ->> '$.hidden.patientphone' AS patientphone,
       item ->> '$.hidden.patient' AS patient, item ->> '$.hidden.code' AS code,
       item ->> '$.hidden.visitdate' AS visitdate, item ->> '$.hidden.messageid' AS messageid,
       item ->> '$.hidden.worker' AS worker,
       try_cast(answer ->> '$.boolean' AS BOOLEAN) AS provided_care, provided_care IS NOT NULL AS called
FROM survey_forms
LEFT JOIN (SELECT * FROM first_answers WHERE question = 'q_care') USING (page_id, item_no)
