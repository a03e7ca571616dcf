SELECT CAST(CASE WHEN grouping(admission_date) = 0 THEN 3
                 ELSE 2 - grouping(the_year) - grouping(the_month) END AS INTEGER) AS time_level,
       CAST(3 - grouping(town) - grouping(care_centre_name) - grouping(ward_name) AS INTEGER)
           AS place_level,
       the_year, the_month, admission_date, town, care_centre_name, ward_name,
       CAST(sum(total_available_bed) AS BIGINT) AS total_available
FROM report
GROUP BY GROUPING SETS (
    (),
    (town),
    (town, care_centre_name),
    (town, care_centre_name, ward_name),
    (the_year),
    (the_year, town),
    (the_year, town, care_centre_name),
    (the_year, town, care_centre_name, ward_name),
    (the_year, the_month),
    (the_year, the_month, town),
    (the_year, the_month, town, care_centre_name),
    (the_year, the_month, town, care_centre_name, ward_name),
    (admission_date),
    (admission_date, town),
    (admission_date, town, care_centre_name),
    (admission_date, town, care_centre_name, ward_name)
)
