-- Every answer with every report that agrees on sender, patient and code.
SELECT page_id, item_no, message_id, service_date, visit_date, provided_care
FROM clean_survey s
JOIN attributed_messages m
  ON workerphone IS NOT DISTINCT FROM sender_phone AND patientphone = patient_phone
 AND patient = patient_name AND s.code = m.code
