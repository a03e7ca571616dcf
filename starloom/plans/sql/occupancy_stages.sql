-- Stages of the occupancy load in DuckDB SQL, as an independent statement of
-- what each stage holds.  Query files append a final SELECT to this WITH list.
WITH
nyr_extract AS (
    SELECT CAST(a.admission_date AS TIMESTAMP) AS admission_date,
           nullif(b.bed_status, '') AS bed_status,
           w.ward_capacity,
           w.ward_id,
           nullif(w.ward_name, '') AS ward_name,
           nullif(c.care_centre_name, '') AS care_centre_name,
           nullif(c.town, '') AS town,
           'NYR' AS datasource
    FROM nyr_admission a
    JOIN nyr_bed b ON a.bed_id = b.bed_id
    JOIN nyr_ward w ON b.ward_id = w.ward_id
    JOIN nyr_care_centre c ON w.care_centre_id = c.care_centre_id
),
wyr_text AS (
    SELECT reservation_id, admission_date AS raw_text,
           regexp_replace(admission_date, '^\s+|\s+$', '', 'g') AS t
    FROM wyr_reservation
),
wyr_parsed AS (
    SELECT reservation_id, raw_text,
           CASE
             WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  AND try_strptime(t, '%m-%d-%Y') IS NOT NULL
               THEN CAST(try_strptime(t, '%m-%d-%Y') AS DATE)
             WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  AND try_strptime(t, '%d-%m-%Y') IS NOT NULL
               THEN CAST(try_strptime(t, '%d-%m-%Y') AS DATE)
             WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
           END AS admission_day,
           CASE
             WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  AND try_strptime(t, '%m-%d-%Y') IS NOT NULL THEN 'MM-dd-yyyy'
             WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  AND try_strptime(t, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy'
             WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(t, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
           END AS format_used
    FROM wyr_text
),
wyr_extract AS (
    SELECT CAST(r.admission_day AS TIMESTAMP) AS admission_date,
           nullif(b.bed_status, '') AS bed_status,
           w.ward_capacity,
           w.ward_no AS ward_id,
           nullif(w.ward_name, '') AS ward_name,
           nullif(c.care_centre_name, '') AS care_centre_name,
           nullif(c.town, '') AS town,
           'WYR' AS datasource
    FROM wyr_bedassigned ba
    JOIN wyr_parsed r ON ba.reservation_id = r.reservation_id
    JOIN wyr_bed b ON ba.bed_no = b.bed_no
    JOIN wyr_ward w ON b.ward_no = w.ward_no
    JOIN wyr_care_centre c ON w.care_id = c.care_id
),
stacked AS (
    SELECT * FROM nyr_extract
    UNION ALL
    SELECT * FROM wyr_extract
),
date_errors AS (
    SELECT row_number() OVER (ORDER BY datasource NULLS LAST, ward_id NULLS LAST,
                              ward_name NULLS LAST, care_centre_name NULLS LAST,
                              bed_status NULLS LAST, ward_capacity NULLS LAST) AS error_id,
           DATE '1111-01-01' AS admission_date, bed_status, ward_capacity, ward_id, ward_name,
           care_centre_name, datasource
    FROM stacked
    WHERE admission_date IS NULL OR CAST(admission_date AS DATE) = DATE '1111-01-01'
),
other_errors AS (
    SELECT row_number() OVER (ORDER BY datasource NULLS LAST, ward_id NULLS LAST,
                              ward_name NULLS LAST, care_centre_name NULLS LAST,
                              bed_status NULLS LAST, ward_capacity NULLS LAST) AS other_error_id,
           bed_status, ward_capacity, ward_id, ward_name, care_centre_name, datasource
    FROM stacked
    WHERE bed_status IS NULL OR ward_capacity IS NULL OR ward_id IS NULL
       OR ward_name IS NULL OR care_centre_name IS NULL
),
cleansed AS (
    SELECT CAST(admission_date AS DATE) AS admission_date,
           CASE WHEN upper(bed_status) = 'NOT OCCUPIED' THEN 'AVAILABLE'
                ELSE upper(bed_status) END AS bed_status,
           ward_capacity, ward_id, upper(ward_name) AS ward_name,
           upper(care_centre_name) AS care_centre_name, upper(town) AS town, datasource
    FROM stacked
    WHERE admission_date IS NOT NULL AND CAST(admission_date AS DATE) <> DATE '1111-01-01'
),
daily_counts AS (
    SELECT admission_date, ward_capacity, ward_name, ward_id, care_centre_name, town, datasource,
           CAST(sum(CASE WHEN bed_status = 'OCCUPIED' THEN 1 ELSE 0 END) AS BIGINT) AS occ
    FROM cleansed
    GROUP BY admission_date, ward_capacity, ward_name, ward_id, care_centre_name, town, datasource
),
daily AS (
    SELECT admission_date,
           upper(strftime(admission_date, '%b')) AS the_month,
           CAST(year(admission_date) AS BIGINT) AS the_year,
           occ AS total_occupied_beds,
           ward_capacity - occ AS total_available_beds,
           CASE WHEN ward_capacity > 0
                THEN CAST(CAST((20000 * occ + ward_capacity) // (2 * ward_capacity) AS DECIMAL(18, 2))
                          * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2))
           END AS bed_to_ward_ratio,
           ward_capacity, ward_name, ward_id, care_centre_name, town, datasource
    FROM daily_counts
),
keyed AS (
    SELECT row_number() OVER (ORDER BY admission_date, datasource, ward_id) AS stage_id,
           admission_date, the_month, the_year, total_occupied_beds, total_available_beds,
           bed_to_ward_ratio, ward_capacity, ward_name, ward_id AS ward_no, care_centre_name,
           town, datasource
    FROM daily
),
time_dim AS (
    SELECT row_number() OVER (ORDER BY admission_date) AS time_id, admission_date,
           upper(strftime(admission_date, '%b')) AS the_month,
           CAST(year(admission_date) AS BIGINT) AS the_year
    FROM (SELECT DISTINCT admission_date FROM keyed)
),
centre_dim AS (
    SELECT row_number() OVER (ORDER BY care_centre_name, town NULLS LAST) AS care_centre_id,
           care_centre_name, town
    FROM (SELECT DISTINCT care_centre_name, town FROM keyed WHERE care_centre_name IS NOT NULL)
),
ward_dim AS (
    SELECT row_number() OVER (ORDER BY datasource, ward_no) AS ward_id,
           datasource, ward_no, ward_name, ward_capacity,
           TIMESTAMP '2025-01-01 00:00:00' AS valid_from,
           CAST(NULL AS TIMESTAMP) AS valid_to, 'Y' AS current_flag
    FROM (SELECT DISTINCT datasource, ward_no, ward_name, ward_capacity FROM keyed
          WHERE ward_name IS NOT NULL)
),
resolved AS (
    SELECT k.*, t.time_id, c.care_centre_id AS centre_key, w.ward_id AS ward_key
    FROM keyed k
    JOIN time_dim t ON k.admission_date = t.admission_date
    LEFT JOIN centre_dim c ON k.care_centre_name = c.care_centre_name
                          AND k.town IS NOT DISTINCT FROM c.town
    LEFT JOIN ward_dim w ON k.datasource = w.datasource AND k.ward_no = w.ward_no
),
fact AS (
    SELECT row_number() OVER (ORDER BY admission_date, datasource, ward_no) AS report_id,
           time_id AS fk1_time_id, centre_key AS fk2_care_centre_id, ward_key AS fk3_ward_id,
           total_occupied_beds AS total_occupied_bed, total_available_beds AS total_available_bed,
           CAST(round(bed_to_ward_ratio) AS BIGINT) AS bed_to_ward_ratio
    FROM resolved
    WHERE centre_key IS NOT NULL AND ward_key IS NOT NULL
),
rejects AS (
    SELECT stage_id, admission_date, the_month, the_year, total_occupied_beds,
           total_available_beds, bed_to_ward_ratio, ward_capacity, ward_name, ward_no,
           care_centre_name, town, datasource
    FROM resolved
    WHERE centre_key IS NULL OR ward_key IS NULL
),
report AS (
    SELECT f.report_id, t.admission_date, t.the_year, t.the_month, w.ward_name,
           c.care_centre_name, c.town, f.total_occupied_bed, f.total_available_bed,
           f.bed_to_ward_ratio
    FROM fact f
    JOIN time_dim t ON f.fk1_time_id = t.time_id
    JOIN ward_dim w ON f.fk3_ward_id = w.ward_id
    JOIN centre_dim c ON f.fk2_care_centre_id = c.care_centre_id
)
