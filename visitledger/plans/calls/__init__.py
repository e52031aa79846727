"""Call centre event log, audit quotas and call queues."""
