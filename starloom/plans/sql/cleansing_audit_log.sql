SELECT i AS issue_id, 'S1_STAGEAREA' AS table_name, CAST(0 AS BIGINT) AS data_error_code,
       'Quality checks' AS issue_desc, TIMESTAMP '2025-01-01 00:00:00' AS issue_date,
       'completed' AS issue_status, TIMESTAMP '2025-01-01 00:00:00' AS status_update_date
FROM range(1, 1 + (SELECT count(*) FROM stacked WHERE admission_date IS NULL)
                + (SELECT count(*) FROM cleansed)
                + (SELECT count(*) FROM stacked
                   WHERE admission_date IS NOT NULL
                     AND CAST(admission_date AS DATE) <> DATE '1111-01-01'
                     AND upper(bed_status) = 'NOT OCCUPIED')) t(i)
