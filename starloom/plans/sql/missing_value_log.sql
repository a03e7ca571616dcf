SELECT * FROM other_errors
