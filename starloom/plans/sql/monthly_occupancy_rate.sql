SELECT care_centre_name, town, the_year, month_number, the_month, occupied, capacity,
       CAST(CAST((20000 * occupied + capacity) // (2 * capacity) AS DECIMAL(18, 2)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS occupancy_rate
FROM (
    SELECT care_centre_name, town, the_year, CAST(month(admission_date) AS INTEGER) AS month_number,
           the_month, CAST(sum(total_occupied_bed) AS BIGINT) AS occupied,
           CAST(sum(total_occupied_bed + total_available_bed) AS BIGINT) AS capacity
    FROM report
    WHERE total_available_bed IS NOT NULL AND total_occupied_bed + total_available_bed <> 0
    GROUP BY care_centre_name, town, the_year, month(admission_date), the_month
)
