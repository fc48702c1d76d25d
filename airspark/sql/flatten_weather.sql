SELECT * FROM wflat
