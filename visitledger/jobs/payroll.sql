SELECT role, number, payment, reports, payment_due FROM priced_payments
