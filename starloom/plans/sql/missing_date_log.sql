SELECT * FROM date_errors
