SELECT message_id, payment_phone, typed_date, outcome, service_date FROM attributed_messages
