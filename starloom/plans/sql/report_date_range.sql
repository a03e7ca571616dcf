SELECT * FROM report
WHERE town = (SELECT min(town) FROM centre_dim)
  AND admission_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
