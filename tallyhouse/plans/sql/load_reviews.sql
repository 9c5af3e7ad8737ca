SELECT * EXCLUDE (reasons) FROM {{checked_reviews}} WHERE reasons = []
