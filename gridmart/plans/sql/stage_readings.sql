SELECT * FROM stg_readings
