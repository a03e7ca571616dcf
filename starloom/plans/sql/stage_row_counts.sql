SELECT 'extract_nyr' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM nyr_extract
UNION ALL SELECT 'extract_wyr', count(*) FROM wyr_extract
UNION ALL SELECT 'stacked_staging', count(*) FROM stacked
UNION ALL SELECT 'date_error_log', count(*) FROM date_errors
UNION ALL SELECT 'other_error_log', count(*) FROM other_errors
UNION ALL SELECT 'cleansed_staging', count(*) FROM cleansed
UNION ALL SELECT 'update_audit_log',
    (SELECT count(*) FROM stacked WHERE admission_date IS NULL) + (SELECT count(*) FROM cleansed)
    + (SELECT count(*) FROM stacked WHERE admission_date IS NOT NULL
          AND CAST(admission_date AS DATE) <> DATE '1111-01-01' AND upper(bed_status) = 'NOT OCCUPIED')
UNION ALL SELECT 'staged_with_keys', count(*) FROM keyed
UNION ALL SELECT 'time_dimension', count(*) FROM time_dim
UNION ALL SELECT 'care_centre_dimension', count(*) FROM centre_dim
UNION ALL SELECT 'ward_dimension_first_load', count(*) FROM ward_dim
UNION ALL SELECT 'bed_occupancy_fact', count(*) FROM fact
UNION ALL SELECT 'fact_rejects', count(*) FROM rejects
