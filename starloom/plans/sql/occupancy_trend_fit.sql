SELECT care_centre_name, town, CAST(count(*) AS BIGINT) AS months,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT care_centre_name, town,
           CAST((the_year - 2019) * 12 + month(admission_date) - 1 AS DOUBLE) AS x,
           sum(total_occupied_bed) * 100.0 / sum(total_occupied_bed + total_available_bed) AS y
    FROM report
    WHERE total_available_bed IS NOT NULL AND total_occupied_bed + total_available_bed <> 0
    GROUP BY care_centre_name, town, the_year, month(admission_date)
)
GROUP BY care_centre_name, town
