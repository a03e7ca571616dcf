SELECT * FROM cleansed
