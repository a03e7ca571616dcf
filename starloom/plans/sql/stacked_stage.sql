SELECT * FROM stacked
