SELECT care_centre_name, town, datasource, CAST(year(admission_date) AS BIGINT) AS the_year,
       CAST(month(admission_date) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE bed_status = 'OCCUPIED') AS BIGINT) AS occupied_rows,
       CAST(count(*) FILTER (WHERE bed_status IS NULL) AS BIGINT) AS unknown_status_rows
FROM cleansed
GROUP BY care_centre_name, town, datasource, year(admission_date), month(admission_date)
