SELECT * FROM time_dim
