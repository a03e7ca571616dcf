SELECT report_id, 'fk1_time_id' AS column_name, fk1_time_id AS orphan_value FROM fact
WHERE fk1_time_id NOT IN (SELECT time_id FROM time_dim)
UNION ALL
SELECT report_id, 'fk2_care_centre_id', fk2_care_centre_id FROM fact
WHERE fk2_care_centre_id NOT IN (SELECT care_centre_id FROM centre_dim)
UNION ALL
SELECT report_id, 'fk3_ward_id', fk3_ward_id FROM fact
WHERE fk3_ward_id NOT IN (SELECT ward_id FROM ward_dim)
