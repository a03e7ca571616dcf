SELECT * FROM (
    SELECT 'time_dimension' AS table_name, 'the_month' AS column_name, 'max_length' AS rule,
           CAST(count(*) FILTER (WHERE length(the_month) > 3) AS BIGINT) AS violations FROM time_dim
    UNION ALL SELECT 'time_dimension', 'time_id', 'not_null', count(*) FILTER (WHERE time_id IS NULL) FROM time_dim
    UNION ALL SELECT 'care_centre_dimension', 'care_centre_id', 'not_null',
                     count(*) FILTER (WHERE care_centre_id IS NULL) FROM centre_dim
    UNION ALL SELECT 'care_centre_dimension', 'care_centre_name', 'max_length',
                     count(*) FILTER (WHERE length(care_centre_name) > 100) FROM centre_dim
    UNION ALL SELECT 'care_centre_dimension', 'town', 'max_length',
                     count(*) FILTER (WHERE length(town) > 100) FROM centre_dim
    UNION ALL SELECT 'ward_dimension_first_load', 'ward_id', 'not_null',
                     count(*) FILTER (WHERE ward_id IS NULL) FROM ward_dim
    UNION ALL SELECT 'ward_dimension_first_load', 'ward_name', 'max_length',
                     count(*) FILTER (WHERE length(ward_name) > 100) FROM ward_dim
    UNION ALL SELECT 'bed_occupancy_fact', 'report_id', 'not_null',
                     count(*) FILTER (WHERE report_id IS NULL) FROM fact
    UNION ALL SELECT 'bed_occupancy_fact', 'fk1_time_id', 'not_null',
                     count(*) FILTER (WHERE fk1_time_id IS NULL) FROM fact
    UNION ALL SELECT 'bed_occupancy_fact', 'fk2_care_centre_id', 'not_null',
                     count(*) FILTER (WHERE fk2_care_centre_id IS NULL) FROM fact
    UNION ALL SELECT 'bed_occupancy_fact', 'fk3_ward_id', 'not_null',
                     count(*) FILTER (WHERE fk3_ward_id IS NULL) FROM fact
    UNION ALL SELECT 'time_dimension', 'time_id', 'primary_key',
                     coalesce(sum(n), 0) FROM (SELECT count(*) n FROM time_dim GROUP BY time_id HAVING count(*) > 1)
    UNION ALL SELECT 'care_centre_dimension', 'care_centre_id', 'primary_key',
                     coalesce(sum(n), 0) FROM (SELECT count(*) n FROM centre_dim GROUP BY care_centre_id HAVING count(*) > 1)
    UNION ALL SELECT 'ward_dimension_first_load', 'ward_id', 'primary_key',
                     coalesce(sum(n), 0) FROM (SELECT count(*) n FROM ward_dim GROUP BY ward_id HAVING count(*) > 1)
    UNION ALL SELECT 'bed_occupancy_fact', 'report_id', 'primary_key',
                     coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fact GROUP BY report_id HAVING count(*) > 1)
)
WHERE violations > 0
