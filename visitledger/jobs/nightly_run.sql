SELECT 'audit' AS output_name, 'callcenter' AS job, TIMESTAMP '2018-12-01 01:00:00' AS run_time,
       coalesce(sum(needed), 0)::BIGINT AS row_count, NULL::BIGINT AS total_payment
FROM call_quotas
WHERE needed > 0 AND chw_district IS NOT NULL
  AND (chw_district <> 'Test' OR NOT EXISTS (SELECT * FROM attributed_messages WHERE training))
UNION ALL
SELECT 'training', 'callcenter', TIMESTAMP '2018-12-01 01:00:00', least(count(*), 500), NULL
FROM attributed_messages WHERE training
UNION ALL
SELECT 'workers', 'payments', TIMESTAMP '2018-12-01 02:00:00', count(*), coalesce(sum(payment), 0)::BIGINT
FROM payroll WHERE role = 'worker'
UNION ALL
SELECT 'supers', 'payments', TIMESTAMP '2018-12-01 02:00:00', count(*), coalesce(sum(payment), 0)::BIGINT
FROM payroll WHERE role = 'supervisor'
UNION ALL
SELECT 'report', 'reports', TIMESTAMP '2018-12-01 03:00:00', count(*), NULL FROM verification_report
