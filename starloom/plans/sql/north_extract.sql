SELECT * FROM nyr_extract
