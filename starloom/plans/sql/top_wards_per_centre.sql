SELECT * FROM (
    SELECT care_centre_name, town, datasource, ward_no, ward_name, occupied,
           CAST(rank() OVER (PARTITION BY care_centre_name, town ORDER BY occupied DESC) AS INTEGER)
               AS ward_rank
    FROM (
        SELECT c.care_centre_name, c.town, w.datasource, w.ward_no, w.ward_name,
               CAST(sum(f.total_occupied_bed) AS BIGINT) AS occupied
        FROM fact f
        JOIN ward_dim w ON f.fk3_ward_id = w.ward_id
        JOIN centre_dim c ON f.fk2_care_centre_id = c.care_centre_id
        GROUP BY c.care_centre_name, c.town, w.datasource, w.ward_no, w.ward_name
    )
)
WHERE ward_rank <= 3
