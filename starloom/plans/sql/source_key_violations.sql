SELECT * FROM (
SELECT 'nyr_care_centre' AS table_name, 'care_centre_id' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE care_centre_id IS NULL) AS BIGINT) AS violations FROM nyr_care_centre
UNION ALL
SELECT 'nyr_care_centre', 'care_centre_id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM nyr_care_centre WHERE care_centre_id IS NOT NULL GROUP BY care_centre_id HAVING count(*) > 1)
UNION ALL
SELECT 'nyr_ward' AS table_name, 'ward_id' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE ward_id IS NULL) AS BIGINT) AS violations FROM nyr_ward
UNION ALL
SELECT 'nyr_ward', 'ward_id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM nyr_ward WHERE ward_id IS NOT NULL GROUP BY ward_id HAVING count(*) > 1)
UNION ALL
SELECT 'nyr_bed' AS table_name, 'bed_id' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE bed_id IS NULL) AS BIGINT) AS violations FROM nyr_bed
UNION ALL
SELECT 'nyr_bed', 'bed_id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM nyr_bed WHERE bed_id IS NOT NULL GROUP BY bed_id HAVING count(*) > 1)
UNION ALL
SELECT 'nyr_admission' AS table_name, 'admission_id' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE admission_id IS NULL) AS BIGINT) AS violations FROM nyr_admission
UNION ALL
SELECT 'nyr_admission', 'admission_id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM nyr_admission WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING count(*) > 1)
UNION ALL
SELECT 'wyr_care_centre' AS table_name, 'care_id' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE care_id IS NULL) AS BIGINT) AS violations FROM wyr_care_centre
UNION ALL
SELECT 'wyr_care_centre', 'care_id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM wyr_care_centre WHERE care_id IS NOT NULL GROUP BY care_id HAVING count(*) > 1)
UNION ALL
SELECT 'wyr_ward' AS table_name, 'ward_no' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE ward_no IS NULL) AS BIGINT) AS violations FROM wyr_ward
UNION ALL
SELECT 'wyr_ward', 'ward_no', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM wyr_ward WHERE ward_no IS NOT NULL GROUP BY ward_no HAVING count(*) > 1)
UNION ALL
SELECT 'wyr_bed' AS table_name, 'bed_no' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE bed_no IS NULL) AS BIGINT) AS violations FROM wyr_bed
UNION ALL
SELECT 'wyr_bed', 'bed_no', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM wyr_bed WHERE bed_no IS NOT NULL GROUP BY bed_no HAVING count(*) > 1)
UNION ALL
SELECT 'wyr_reservation' AS table_name, 'reservation_id' AS column_name, 'null_id' AS rule,
       CAST(count(*) FILTER (WHERE reservation_id IS NULL) AS BIGINT) AS violations FROM wyr_reservation
UNION ALL
SELECT 'wyr_reservation', 'reservation_id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM wyr_reservation WHERE reservation_id IS NOT NULL GROUP BY reservation_id HAVING count(*) > 1)
UNION ALL
SELECT 'nyr_admission', 'bed_id', 'missing_parent', CAST(count(*) AS BIGINT) FROM nyr_admission x
WHERE x.bed_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nyr_bed y WHERE y.bed_id = x.bed_id)
UNION ALL
SELECT 'nyr_bed', 'ward_id', 'missing_parent', CAST(count(*) AS BIGINT) FROM nyr_bed x
WHERE x.ward_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nyr_ward y WHERE y.ward_id = x.ward_id)
UNION ALL
SELECT 'nyr_ward', 'care_centre_id', 'missing_parent', CAST(count(*) AS BIGINT) FROM nyr_ward x
WHERE x.care_centre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nyr_care_centre y WHERE y.care_centre_id = x.care_centre_id)
UNION ALL
SELECT 'wyr_bedassigned', 'reservation_id', 'missing_parent', CAST(count(*) AS BIGINT) FROM wyr_bedassigned x
WHERE x.reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wyr_reservation y WHERE y.reservation_id = x.reservation_id)
UNION ALL
SELECT 'wyr_bedassigned', 'bed_no', 'missing_parent', CAST(count(*) AS BIGINT) FROM wyr_bedassigned x
WHERE x.bed_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wyr_bed y WHERE y.bed_no = x.bed_no)
UNION ALL
SELECT 'wyr_bed', 'ward_no', 'missing_parent', CAST(count(*) AS BIGINT) FROM wyr_bed x
WHERE x.ward_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wyr_ward y WHERE y.ward_no = x.ward_no)
UNION ALL
SELECT 'wyr_ward', 'care_id', 'missing_parent', CAST(count(*) AS BIGINT) FROM wyr_ward x
WHERE x.care_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wyr_care_centre y WHERE y.care_id = x.care_id)
)
WHERE violations > 0
