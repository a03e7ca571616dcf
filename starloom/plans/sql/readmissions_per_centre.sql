WITH stays AS (
    SELECT DISTINCT 'NYR' AS ds, s.admission_id AS id, resident_id AS person, CAST(admission_date AS DATE) AS a,
           CAST(discharge_date AS DATE) AS d
    FROM nyr_stay s JOIN nyr_admission m ON m.admission_id = s.admission_id
    WHERE CAST(admission_date AS DATE) <> DATE '1111-01-01'
    UNION ALL
    SELECT 'WYR', s.reservation_id, resident_no, admission_day, CAST(discharge_date AS DATE)
    FROM wyr_stay s JOIN wyr_parsed p ON p.reservation_id = s.reservation_id
    WHERE admission_day <> DATE '1111-01-01'),
valid AS (SELECT * FROM stays WHERE d IS NULL OR d >= a),
homes AS (
    SELECT 'NYR' AS ds, admission_id AS id, w.care_centre_id AS centre, upper(nullif(care_centre_name, '')) AS n,
           upper(nullif(town, '')) AS t
    FROM nyr_admission JOIN nyr_bed USING (bed_id) JOIN nyr_ward w USING (ward_id)
    JOIN nyr_care_centre c ON c.care_centre_id = w.care_centre_id
    UNION
    SELECT 'WYR', reservation_id, w.care_id, upper(nullif(care_centre_name, '')), upper(nullif(town, ''))
    FROM wyr_bedassigned JOIN wyr_bed USING (bed_no) JOIN wyr_ward w USING (ward_no)
    JOIN wyr_care_centre c ON c.care_id = w.care_id),
back AS (
    SELECT *, EXISTS (SELECT 1 FROM valid o WHERE o.ds = v.ds AND o.person = v.person AND o.a BETWEEN v.d + 1 AND v.d + 30) AS again
    FROM valid v WHERE d IS NOT NULL),
counted AS (SELECT DISTINCT b.ds, b.id, d, again, n, t FROM back b JOIN homes h ON h.ds = b.ds AND h.id = b.id WHERE n IS NOT NULL)
SELECT n AS care_centre_name, t AS town, CAST(year(d) AS BIGINT) AS the_year, CAST(count(*) AS BIGINT) AS discharges,
       CAST(count(*) FILTER (again) AS BIGINT) AS readmitted,
       CAST((20000 * count(*) FILTER (again) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(18, 2)) AS readmission_rate
FROM counted GROUP BY ALL
