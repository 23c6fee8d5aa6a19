SELECT * FROM daily_value
