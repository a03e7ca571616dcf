WITH nyr AS (
    SELECT CASE WHEN b.bed_id IS NULL THEN 'no_bed'
                WHEN w.ward_id IS NULL THEN 'no_ward'
                WHEN c.care_centre_id IS NULL THEN 'no_centre' END AS step
    FROM nyr_admission a
    LEFT JOIN nyr_bed b ON a.bed_id = b.bed_id
    LEFT JOIN nyr_ward w ON b.ward_id = w.ward_id
    LEFT JOIN (SELECT DISTINCT care_centre_id FROM nyr_care_centre) c
           ON w.care_centre_id = c.care_centre_id
),
wyr AS (
    SELECT CASE WHEN r.reservation_id IS NULL THEN 'no_reservation'
                WHEN b.bed_no IS NULL THEN 'no_bed'
                WHEN w.ward_no IS NULL THEN 'no_ward'
                WHEN c.care_id IS NULL THEN 'no_centre' END AS step
    FROM wyr_bedassigned ba
    LEFT JOIN (SELECT DISTINCT reservation_id FROM wyr_reservation) r
           ON ba.reservation_id = r.reservation_id
    LEFT JOIN wyr_bed b ON ba.bed_no = b.bed_no
    LEFT JOIN wyr_ward w ON b.ward_no = w.ward_no
    LEFT JOIN (SELECT DISTINCT care_id FROM wyr_care_centre) c ON w.care_id = c.care_id
),
steps(datasource, step) AS (
    VALUES ('NYR', 'no_bed'), ('NYR', 'no_ward'), ('NYR', 'no_centre'),
           ('WYR', 'no_reservation'), ('WYR', 'no_bed'), ('WYR', 'no_ward'), ('WYR', 'no_centre'),
           ('WYR', 'unassigned_reservation')
),
lost AS (
    SELECT 'NYR' AS datasource, step, count(*) AS n FROM nyr WHERE step IS NOT NULL GROUP BY step
    UNION ALL
    SELECT 'WYR', step, count(*) FROM wyr WHERE step IS NOT NULL GROUP BY step
    UNION ALL
    SELECT 'WYR', 'unassigned_reservation', count(*) FROM wyr_reservation r
    WHERE NOT EXISTS (SELECT 1 FROM wyr_bedassigned ba WHERE ba.reservation_id = r.reservation_id)
)
SELECT s.datasource, s.step, CAST(coalesce(l.n, 0) AS BIGINT) AS lost_rows
FROM steps s LEFT JOIN lost l ON s.datasource = l.datasource AND s.step = l.step
