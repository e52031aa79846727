SELECT page_id, item_no, workerphone, patientphone, patient, code, visit_date, provided_care
FROM clean_survey
ANTI JOIN (SELECT * FROM encounter_pairs WHERE service_date >= DATE '2018-12-01' - 9999 * 7) USING (page_id, item_no)
