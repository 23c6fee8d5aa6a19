SELECT * FROM fuel_mix
