WITH cols(table_name, column_name, is_text) AS (
    VALUES ('nyr_care_centre', 'care_centre_id', false), ('nyr_care_centre', 'care_centre_name', true),
           ('nyr_care_centre', 'town', true),
           ('nyr_ward', 'ward_id', false), ('nyr_ward', 'care_centre_id', false),
           ('nyr_ward', 'ward_name', true), ('nyr_ward', 'ward_capacity', false),
           ('nyr_bed', 'bed_id', false), ('nyr_bed', 'ward_id', false), ('nyr_bed', 'bed_status', true),
           ('nyr_admission', 'admission_id', false), ('nyr_admission', 'bed_id', false),
           ('nyr_admission', 'admission_date', false), ('nyr_admission', 'recorded_at', false),
           ('wyr_care_centre', 'care_id', false), ('wyr_care_centre', 'care_centre_name', true),
           ('wyr_care_centre', 'town', true),
           ('wyr_ward', 'ward_no', false), ('wyr_ward', 'care_id', false),
           ('wyr_ward', 'ward_name', true), ('wyr_ward', 'ward_capacity', false),
           ('wyr_bed', 'bed_no', false), ('wyr_bed', 'ward_no', false), ('wyr_bed', 'bed_status', true),
           ('wyr_reservation', 'reservation_id', false), ('wyr_reservation', 'admission_date', true),
           ('wyr_reservation', 'recorded_at', false),
           ('wyr_bedassigned', 'reservation_id', false), ('wyr_bedassigned', 'bed_no', false)
),
vals AS (
    SELECT 'nyr_care_centre' AS t, 'care_centre_id' AS c, CAST(care_centre_id AS VARCHAR) AS v FROM nyr_care_centre
    UNION ALL SELECT 'nyr_care_centre', 'care_centre_name', care_centre_name FROM nyr_care_centre
    UNION ALL SELECT 'nyr_care_centre', 'town', town FROM nyr_care_centre
    UNION ALL SELECT 'nyr_ward', 'ward_id', CAST(ward_id AS VARCHAR) FROM nyr_ward
    UNION ALL SELECT 'nyr_ward', 'care_centre_id', CAST(care_centre_id AS VARCHAR) FROM nyr_ward
    UNION ALL SELECT 'nyr_ward', 'ward_name', ward_name FROM nyr_ward
    UNION ALL SELECT 'nyr_ward', 'ward_capacity', CAST(ward_capacity AS VARCHAR) FROM nyr_ward
    UNION ALL SELECT 'nyr_bed', 'bed_id', CAST(bed_id AS VARCHAR) FROM nyr_bed
    UNION ALL SELECT 'nyr_bed', 'ward_id', CAST(ward_id AS VARCHAR) FROM nyr_bed
    UNION ALL SELECT 'nyr_bed', 'bed_status', bed_status FROM nyr_bed
    UNION ALL SELECT 'nyr_admission', 'admission_id', CAST(admission_id AS VARCHAR) FROM nyr_admission
    UNION ALL SELECT 'nyr_admission', 'bed_id', CAST(bed_id AS VARCHAR) FROM nyr_admission
    UNION ALL SELECT 'nyr_admission', 'admission_date', CAST(admission_date AS VARCHAR) FROM nyr_admission
    UNION ALL SELECT 'nyr_admission', 'recorded_at', CAST(recorded_at AS VARCHAR) FROM nyr_admission
    UNION ALL SELECT 'wyr_care_centre', 'care_id', CAST(care_id AS VARCHAR) FROM wyr_care_centre
    UNION ALL SELECT 'wyr_care_centre', 'care_centre_name', care_centre_name FROM wyr_care_centre
    UNION ALL SELECT 'wyr_care_centre', 'town', town FROM wyr_care_centre
    UNION ALL SELECT 'wyr_ward', 'ward_no', CAST(ward_no AS VARCHAR) FROM wyr_ward
    UNION ALL SELECT 'wyr_ward', 'care_id', CAST(care_id AS VARCHAR) FROM wyr_ward
    UNION ALL SELECT 'wyr_ward', 'ward_name', ward_name FROM wyr_ward
    UNION ALL SELECT 'wyr_ward', 'ward_capacity', CAST(ward_capacity AS VARCHAR) FROM wyr_ward
    UNION ALL SELECT 'wyr_bed', 'bed_no', CAST(bed_no AS VARCHAR) FROM wyr_bed
    UNION ALL SELECT 'wyr_bed', 'ward_no', CAST(ward_no AS VARCHAR) FROM wyr_bed
    UNION ALL SELECT 'wyr_bed', 'bed_status', bed_status FROM wyr_bed
    UNION ALL SELECT 'wyr_reservation', 'reservation_id', CAST(reservation_id AS VARCHAR) FROM wyr_reservation
    UNION ALL SELECT 'wyr_reservation', 'admission_date', admission_date FROM wyr_reservation
    UNION ALL SELECT 'wyr_reservation', 'recorded_at', CAST(recorded_at AS VARCHAR) FROM wyr_reservation
    UNION ALL SELECT 'wyr_bedassigned', 'reservation_id', CAST(reservation_id AS VARCHAR) FROM wyr_bedassigned
    UNION ALL SELECT 'wyr_bedassigned', 'bed_no', CAST(bed_no AS VARCHAR) FROM wyr_bedassigned
)
SELECT cols.table_name, cols.column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count,
       CASE WHEN is_text THEN CAST(count(*) FILTER (WHERE regexp_full_match(v, '[\s\x0B]*')) AS BIGINT) END
           AS blank_count,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_count
FROM vals JOIN cols ON vals.t = cols.table_name AND vals.c = cols.column_name
GROUP BY cols.table_name, cols.column_name, is_text
