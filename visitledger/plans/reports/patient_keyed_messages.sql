SELECT *,
       nullif(nullif(regexp_extract(regexp_replace(patient_phone, '\D', '', 'g'), '\d{9}$'), ''), '000000000')
           AS phone_key,
       nullif(regexp_replace(patient_name, '\PL', '', 'g'), '') AS name_key
FROM attributed_messages
