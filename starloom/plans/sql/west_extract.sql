SELECT * FROM wyr_extract
