WITH kept AS (
    SELECT CAST(a.admission_date AS DATE) AS admission_date,
           CASE WHEN upper(nullif(b.bed_status, '')) = 'NOT OCCUPIED' THEN 'AVAILABLE'
                ELSE upper(nullif(b.bed_status, '')) END AS bed_status,
           w.ward_capacity, w.ward_id, upper(nullif(w.ward_name, '')) AS ward_name,
           upper(nullif(c.care_centre_name, '')) AS care_centre_name,
           upper(nullif(c.town, '')) AS town, 'NYR' AS datasource
    FROM nyr_admission a
    JOIN nyr_bed b ON a.bed_id = b.bed_id
    JOIN nyr_ward w ON b.ward_id = w.ward_id
    JOIN nyr_care_centre c ON w.care_centre_id = c.care_centre_id
    WHERE a.admission_date IS NOT NULL AND CAST(a.admission_date AS DATE) <> DATE '1111-01-01'
      AND a.recorded_at <= CAST(CAST(a.admission_date AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY
),
counted AS (
    SELECT admission_date, ward_capacity, ward_name, ward_id, care_centre_name, town, datasource,
           CAST(sum(CASE WHEN bed_status = 'OCCUPIED' THEN 1 ELSE 0 END) AS BIGINT) AS occ
    FROM kept
    GROUP BY admission_date, ward_capacity, ward_name, ward_id, care_centre_name, town, datasource
)
SELECT admission_date, upper(strftime(admission_date, '%b')) AS the_month,
       CAST(year(admission_date) AS BIGINT) AS the_year, occ AS total_occupied_beds,
       ward_capacity - occ AS total_available_beds,
       CASE WHEN ward_capacity > 0
            THEN CAST(CAST((20000 * occ + ward_capacity) // (2 * ward_capacity) AS DECIMAL(18, 2))
                      * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2))
       END AS bed_to_ward_ratio,
       ward_capacity, ward_name, ward_id, care_centre_name, town, datasource
FROM counted
