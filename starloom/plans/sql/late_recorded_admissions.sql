SELECT CAST(year(admission_date) AS BIGINT) AS the_year,
       CAST(month(admission_date) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE recorded_at > CAST(CAST(admission_date AS DATE) AS TIMESTAMP)
                                                + INTERVAL 8 DAY) AS BIGINT) AS late_rows,
       CAST(max(floor(epoch_us(recorded_at - admission_date) / 86400000000.0)) AS BIGINT)
           AS max_lag_days
FROM nyr_admission
WHERE admission_date IS NOT NULL AND admission_date >= TIMESTAMP '1900-01-01'
GROUP BY year(admission_date), month(admission_date)
