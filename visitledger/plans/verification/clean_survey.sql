SELECT page_id, item_no, submitted_at, workerphone, patientphone,
       upper(replace(r.patient, 'ß', 'SS')) AS patient, upper(replace(r.code, 'ß', 'SS')) AS code,
       CASE WHEN regexp_full_match(visitdate, '(?s)\d{4}-\d\d-\d\d([T ].*)?')
                 THEN try_strptime(visitdate[:10], '%Y-%m-%d')
            WHEN regexp_full_match(visitdate, '\d\d?/\d\d?/\d{4}') THEN try_strptime(visitdate, '%m/%d/%Y')
            WHEN regexp_full_match(visitdate, '[A-Za-z]{3} \d\d? \d{4}') THEN try_strptime(visitdate, '%b %d %Y')
       END::DATE AS visit_date,
       messageid,
       bool_or(r.provided_care) OVER visit AS provided_care,
       count(*) OVER visit AS responses,
       bool_or(r.provided_care) OVER visit <> bool_and(r.provided_care) OVER visit AS conflicting
FROM scan_survey_responses r
WHERE called AND patientphone IS NOT NULL AND r.patient IS NOT NULL AND r.code IS NOT NULL AND visitdate IS NOT NULL
WINDOW visit AS (PARTITION BY patientphone, r.patient, r.code, visitdate)
QUALIFY row_number() OVER (visit ORDER BY submitted_at, response_id, page_id, item_no) = 1
