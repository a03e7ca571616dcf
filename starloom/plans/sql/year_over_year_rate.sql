WITH monthly AS (
    SELECT care_centre_name, town, the_year, month_number, CAST(CAST((20000 * occupied + capacity) // (2 * capacity) AS DECIMAL(18, 2)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS rate
    FROM (
        SELECT care_centre_name, town, the_year, CAST(month(admission_date) AS INTEGER) AS month_number,
               CAST(sum(total_occupied_bed) AS BIGINT) AS occupied,
               CAST(sum(total_occupied_bed + total_available_bed) AS BIGINT) AS capacity
        FROM report
        WHERE total_available_bed IS NOT NULL AND total_occupied_bed + total_available_bed <> 0
        GROUP BY care_centre_name, town, the_year, month(admission_date)
    )
)
SELECT m.care_centre_name, m.town, m.the_year, m.month_number, m.rate, p.rate AS prior_rate,
       CAST(m.rate - p.rate AS DECIMAL(18, 2)) AS change_points
FROM monthly m
LEFT JOIN monthly p ON m.care_centre_name = p.care_centre_name
                   AND m.town IS NOT DISTINCT FROM p.town
                   AND m.month_number = p.month_number AND m.the_year - 1 = p.the_year
