SELECT care_centre_name, town, min(admission_date) AS first_date, max(admission_date) AS last_date,
       CAST(max(admission_date) - min(admission_date) + 1 AS INTEGER) AS days_span,
       CAST(count(DISTINCT admission_date) AS BIGINT) AS report_days
FROM report
GROUP BY care_centre_name, town
