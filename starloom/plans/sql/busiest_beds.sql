SELECT * FROM (
    SELECT datasource, bed_id, admissions,
           CAST(rank() OVER (ORDER BY admissions DESC) AS INTEGER) AS bed_rank
    FROM (
        SELECT 'NYR' AS datasource, bed_id, CAST(count(*) AS BIGINT) AS admissions
        FROM nyr_admission WHERE bed_id IS NOT NULL GROUP BY bed_id
        UNION ALL
        SELECT 'WYR', bed_no, CAST(count(*) AS BIGINT)
        FROM wyr_bedassigned WHERE bed_no IS NOT NULL GROUP BY bed_no
    )
)
WHERE bed_rank <= 20
