"""Input table schemas. All timestamps are timezone-naive UTC, and phone numbers are strings."""

SUBMISSION_SCHEMA = (
    "report_date timestamp_ntz, sender_phone_number string, service_date string, "
    "patient_name string, patient_phone_number string, service_code string"
)

MESSAGE_SCHEMA = (
    "message_id string, report_time timestamp_ntz, sender_phone string, og_service_date string, "
    "patient_name string, patient_phone string, code string"
)

CALL_EVENT_SCHEMA = f"event string, event_time timestamp_ntz, record struct<{MESSAGE_SCHEMA}>, updates struct<code string>"

TABLE_SCHEMAS = {
    "raw_messages": SUBMISSION_SCHEMA,
    "call_events": CALL_EVENT_SCHEMA,
    "survey_pages": "page_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, body string",
    "legacy_messages": (
        f"legacy_id string, original_entry struct<{SUBMISSION_SCHEMA}>, code string, service_date string, "
        "service_time timestamp_ntz, called boolean, no_consent boolean, attempts array<timestamp_ntz>"
    ),
    "sheet_files": "file_id bigint, file_key string, last_modified timestamp_ntz",
    "roster_rows": (
        "row_id bigint, file_id bigint, z08_2 string, chw_name string, training_date string, "
        "contact_number string, phone_ps string, treat int, chw_district string, chw_area string"
    ),
    "endline_rows": "row_id bigint, file_id bigint, chw_phone string, endline string",
    "crosswalk_rows": "row_id bigint, file_id bigint, old_number bigint, last_number bigint",
    "queue_entries": "entry_id bigint, chw_district string, payload string",
}

# Maps submission columns to the messaging gateway's field names.
SUBMISSION_FIELDS = {
    "report_date": "Report_Date",
    "sender_phone_number": "Sender_Phone_Number",
    "service_date": "Service_Date",
    "patient_name": "Patient_Name",
    "patient_phone_number": "Patient_Phone_Number",
    "service_code": "Service_Code",
}

# Maps columns to the field names used by the document stores and the call centre application.
DOCUMENT_FIELDS = {
    "message_id": "_id",
    "legacy_id": "_id",
    "report_time": "timestamp",
    "sender_phone": "senderPhone",
    "og_service_date": "ogServiceDate",
    "patient_name": "patientName",
    "patient_phone": "patientPhone",
    "payment_phone": "paymentPhone",
    "worker_name": "workerName",
    "service_date": "serviceDate",
    "no_consent": "noConsent",
    "original_entry": "originalEntry",
}
