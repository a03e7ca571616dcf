SELECT care_centre_name, town, the_year,
       CAST(sum(CASE WHEN quarter(admission_date) = 1 THEN total_occupied_bed END) AS BIGINT) AS q1,
       CAST(sum(CASE WHEN quarter(admission_date) = 2 THEN total_occupied_bed END) AS BIGINT) AS q2,
       CAST(sum(CASE WHEN quarter(admission_date) = 3 THEN total_occupied_bed END) AS BIGINT) AS q3,
       CAST(sum(CASE WHEN quarter(admission_date) = 4 THEN total_occupied_bed END) AS BIGINT) AS q4
FROM report
GROUP BY care_centre_name, town, the_year
