SELECT care_centre_name, town, quarter, occupied
FROM (
    SELECT care_centre_name, town, CAST(quarter(admission_date) AS INTEGER) AS quarter,
           CAST(sum(total_occupied_bed) AS BIGINT) AS occupied,
           max(CAST(sum(total_occupied_bed) AS BIGINT)) OVER (PARTITION BY care_centre_name, town)
               AS best
    FROM report
    GROUP BY care_centre_name, town, quarter(admission_date)
)
WHERE occupied = best
