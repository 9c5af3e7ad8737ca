SELECT * EXCLUDE (is_first_3_days, is_day_1, is_back_to_school) FROM {{full_calendar}}
