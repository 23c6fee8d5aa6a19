SELECT * FROM stg_units
