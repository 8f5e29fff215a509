SELECT * EXCLUDE (status) FROM ({{company/live_orders}}) WHERE status = 'Pending'
