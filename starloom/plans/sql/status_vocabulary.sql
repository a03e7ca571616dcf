SELECT datasource, raw_status,
       CASE WHEN upper(raw_status) = 'NOT OCCUPIED' THEN 'AVAILABLE' ELSE upper(raw_status) END
           AS conformed_status,
       (CASE WHEN upper(raw_status) = 'NOT OCCUPIED' THEN 'AVAILABLE' ELSE upper(raw_status) END)
           = 'OCCUPIED' AS counts_as_occupied,
       CAST(count(*) AS BIGINT) AS beds
FROM (
    SELECT 'NYR' AS datasource, bed_status AS raw_status FROM nyr_bed
    UNION ALL
    SELECT 'WYR', bed_status FROM wyr_bed
)
GROUP BY datasource, raw_status
