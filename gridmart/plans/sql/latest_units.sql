SELECT * FROM latest_units
