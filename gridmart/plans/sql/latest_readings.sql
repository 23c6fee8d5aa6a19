SELECT * FROM latest_readings
