SELECT * EXCLUDE (purchase_date, reasons) FROM {{checked_orders}} WHERE reasons = []
