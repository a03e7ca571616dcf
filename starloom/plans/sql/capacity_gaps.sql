SELECT g.datasource, g.ward_id, g.ward_name,
       CASE WHEN g.ward_capacity IS NULL THEN 'missing' ELSE 'zero' END AS issue,
       CAST(coalesce(n.staged_rows, 0) AS BIGINT) AS staged_rows
FROM (
    SELECT 'NYR' AS datasource, ward_id, ward_name, ward_capacity FROM nyr_ward
    UNION ALL
    SELECT 'WYR', ward_no, ward_name, ward_capacity FROM wyr_ward
) g
LEFT JOIN (SELECT datasource, ward_id, count(*) AS staged_rows FROM cleansed GROUP BY ALL) n
       ON g.datasource = n.datasource AND g.ward_id = n.ward_id
WHERE g.ward_capacity IS NULL OR g.ward_capacity = 0
