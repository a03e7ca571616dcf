SELECT * FROM ward_dim
