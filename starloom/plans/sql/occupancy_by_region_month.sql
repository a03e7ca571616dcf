SELECT datasource, the_year, month_number, occupied, capacity, CAST(CAST((20000 * occupied + capacity) // (2 * capacity) AS DECIMAL(18, 2)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS occupancy_rate
FROM (
    SELECT w.datasource, t.the_year, CAST(month(t.admission_date) AS INTEGER) AS month_number,
           CAST(sum(f.total_occupied_bed) AS BIGINT) AS occupied,
           CAST(sum(f.total_occupied_bed + f.total_available_bed) AS BIGINT) AS capacity
    FROM fact f
    JOIN time_dim t ON f.fk1_time_id = t.time_id
    JOIN ward_dim w ON f.fk3_ward_id = w.ward_id
    WHERE f.total_available_bed IS NOT NULL AND f.total_occupied_bed + f.total_available_bed <> 0
    GROUP BY w.datasource, t.the_year, month(t.admission_date)
)
