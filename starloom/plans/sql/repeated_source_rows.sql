SELECT 'nyr_care_centre' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM nyr_care_centre)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nyr_care_centre)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT care_centre_id FROM nyr_care_centre GROUP BY care_centre_id HAVING count(*) > 1)) AS repeated_ids
FROM nyr_care_centre
UNION ALL
SELECT 'nyr_ward' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM nyr_ward)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nyr_ward)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT ward_id FROM nyr_ward GROUP BY ward_id HAVING count(*) > 1)) AS repeated_ids
FROM nyr_ward
UNION ALL
SELECT 'nyr_bed' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM nyr_bed)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nyr_bed)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT bed_id FROM nyr_bed GROUP BY bed_id HAVING count(*) > 1)) AS repeated_ids
FROM nyr_bed
UNION ALL
SELECT 'nyr_admission' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM nyr_admission)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nyr_admission)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT admission_id FROM nyr_admission GROUP BY admission_id HAVING count(*) > 1)) AS repeated_ids
FROM nyr_admission
UNION ALL
SELECT 'wyr_care_centre' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM wyr_care_centre)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wyr_care_centre)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT care_id FROM wyr_care_centre GROUP BY care_id HAVING count(*) > 1)) AS repeated_ids
FROM wyr_care_centre
UNION ALL
SELECT 'wyr_ward' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM wyr_ward)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wyr_ward)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT ward_no FROM wyr_ward GROUP BY ward_no HAVING count(*) > 1)) AS repeated_ids
FROM wyr_ward
UNION ALL
SELECT 'wyr_bed' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM wyr_bed)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wyr_bed)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT bed_no FROM wyr_bed GROUP BY bed_no HAVING count(*) > 1)) AS repeated_ids
FROM wyr_bed
UNION ALL
SELECT 'wyr_reservation' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM wyr_reservation)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wyr_reservation)) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT reservation_id FROM wyr_reservation GROUP BY reservation_id HAVING count(*) > 1)) AS repeated_ids
FROM wyr_reservation
UNION ALL
SELECT 'wyr_bedassigned' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM wyr_bedassigned)) AS distinct_rows,
       CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wyr_bedassigned)) AS repeated_rows,
       CAST(NULL AS BIGINT) AS repeated_ids
FROM wyr_bedassigned
