SELECT * FROM centre_dim
