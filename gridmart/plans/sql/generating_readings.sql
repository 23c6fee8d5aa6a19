SELECT * FROM generating
