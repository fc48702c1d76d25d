SELECT * FROM harmonised
