{{company/live_orders}}
