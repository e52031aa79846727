SELECT * FROM dedup_messages
