SELECT care_centre_name, town, the_year, month_number, occupied, capacity,
       CAST(CAST((20000 * occupied + capacity) // (2 * capacity) AS DECIMAL(18, 2)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS rolling_rate
FROM (
    SELECT care_centre_name, town, the_year, month_number,
           CAST(sum(o) OVER w AS BIGINT) AS occupied, CAST(sum(c) OVER w AS BIGINT) AS capacity
    FROM (
        SELECT care_centre_name, town, the_year, CAST(month(admission_date) AS INTEGER) AS month_number,
               sum(total_occupied_bed) AS o, sum(total_occupied_bed + total_available_bed) AS c
        FROM report
        WHERE total_available_bed IS NOT NULL AND total_occupied_bed + total_available_bed <> 0
        GROUP BY care_centre_name, town, the_year, month(admission_date)
    )
    WINDOW w AS (PARTITION BY care_centre_name, town ORDER BY the_year * 12 + month_number
                 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
)
