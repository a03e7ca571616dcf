SELECT reservation_id, raw_text, admission_day, format_used,
       CASE WHEN raw_text IS NULL THEN 'missing'
            WHEN admission_day IS NULL THEN 'unreadable' ELSE 'parsed' END AS outcome
FROM wyr_parsed
