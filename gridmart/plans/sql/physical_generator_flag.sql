SELECT * FROM physical_flag
