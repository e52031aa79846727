-- DuckDB's levenshtein counts bytes, so the characters of each pair are first renamed to single bytes.
WITH pairs AS (
    SELECT page_id, item_no, message_id, patient, patient_name,
           abs(service_date - visit_date)::INTEGER AS days_apart,
           list_distinct(string_split(patient || patient_name, '')) AS alphabet
    FROM survey_orphans o
    JOIN patient_keyed_messages m
      ON o.code = m.code AND phone_key = regexp_extract(regexp_replace(patientphone, '\D', '', 'g'), '\d{9}$')
), renamed AS (
    SELECT *, array_to_string(alphabet, '') AS letters,
           array_to_string([chr(i::INTEGER) FOR i IN generate_series(1, len(alphabet))], '') AS bytes
    FROM pairs
), best AS (
    SELECT page_id, item_no, message_id,
           levenshtein(translate(patient, letters, bytes), translate(patient_name, letters, bytes))::INTEGER
               AS name_distance,
           days_apart
    FROM renamed
    WHERE name_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY page_id, item_no ORDER BY name_distance, days_apart, message_id) = 1
)
SELECT page_id, item_no, message_id, name_distance, days_apart
FROM survey_orphans
LEFT JOIN best USING (page_id, item_no)
