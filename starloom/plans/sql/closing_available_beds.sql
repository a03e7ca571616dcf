SELECT care_centre_name, town, the_year, month_number,
       CAST(sum(total_available_bed) AS BIGINT) AS closing_available
FROM (
    SELECT c.care_centre_name, c.town, t.the_year, CAST(month(t.admission_date) AS INTEGER) AS month_number,
           f.total_available_bed,
           row_number() OVER (PARTITION BY c.care_centre_name, c.town, t.the_year,
                                           month(t.admission_date), w.datasource, w.ward_no
                              ORDER BY t.admission_date DESC) AS rn
    FROM fact f
    JOIN time_dim t ON f.fk1_time_id = t.time_id
    JOIN ward_dim w ON f.fk3_ward_id = w.ward_id
    JOIN centre_dim c ON f.fk2_care_centre_id = c.care_centre_id
)
WHERE rn = 1
GROUP BY care_centre_name, town, the_year, month_number
