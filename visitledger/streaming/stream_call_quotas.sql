SELECT * FROM call_quotas
