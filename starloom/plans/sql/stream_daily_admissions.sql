SELECT CAST(admission_date AS DATE) AS admission_day, CAST(count(*) AS BIGINT) AS admissions
FROM nyr_admission
WHERE admission_date IS NOT NULL
  AND recorded_at <= CAST(CAST(admission_date AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY
GROUP BY CAST(admission_date AS DATE)
