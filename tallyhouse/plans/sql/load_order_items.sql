SELECT * EXCLUDE (reasons) FROM {{checked_items}} WHERE reasons = []
