SELECT * FROM typed_endline_rows WHERE reporting_number IS NOT NULL AND endline IS NOT NULL
