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
one AS (
    SELECT v.ds, v.id, any_value(person) AS person, any_value(a) AS a, any_value(d - a) AS days, min(centre) AS centre
    FROM valid v JOIN homes h ON h.ds = v.ds AND h.id = v.id WHERE d IS NOT NULL GROUP BY v.ds, v.id),
dated AS (SELECT *, CAST(year(a) AS BIGINT) AS y, CAST(quarter(a) AS INTEGER) AS q FROM one),
first AS (SELECT ds, centre, y, q, count(DISTINCT person) AS people FROM dated GROUP BY ALL),
rest AS (SELECT dated.* FROM dated JOIN first USING (ds, centre, y, q) WHERE people < 10),
second AS (SELECT ds, centre, y, count(DISTINCT person) AS people FROM rest GROUP BY ALL),
last AS (SELECT rest.* FROM rest JOIN second USING (ds, centre, y) WHERE people < 10),
released AS (
    SELECT 1 AS release_level, ds, centre, y, q, person, days FROM dated JOIN first USING (ds, centre, y, q) WHERE people >= 10
    UNION ALL
    SELECT 2, ds, centre, y, NULL, person, days FROM rest JOIN second USING (ds, centre, y) WHERE people >= 10
    UNION ALL
    SELECT 3, ds, NULL, y, NULL, person, days FROM last)
SELECT release_level, ds AS datasource, centre AS centre_id, y AS the_year, q AS quarter,
       CAST(count(DISTINCT person) AS BIGINT) AS residents, CAST(count(*) AS BIGINT) AS stays,
       CAST(median(days) AS DOUBLE) AS median_days
FROM released GROUP BY ALL HAVING count(DISTINCT person) >= 10
