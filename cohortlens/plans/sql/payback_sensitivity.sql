SELECT * FROM sensitivity
