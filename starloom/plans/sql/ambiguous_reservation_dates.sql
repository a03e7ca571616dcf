WITH readings AS (
    SELECT reservation_id, admission_date AS raw_text, CAST(recorded_at AS DATE) AS booked,
           CASE WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(t, '%m-%d-%Y') AS DATE) END AS m,
           CASE WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(t, '%d-%m-%Y') AS DATE) END AS d
    FROM wyr_reservation JOIN wyr_text USING (reservation_id)),
clear AS (SELECT m, floor((coalesce(m, d) - booked) / 7) AS lead FROM readings WHERE (m IS NULL) <> (d IS NULL)),
weighed AS (
    SELECT *, (SELECT count(m) FROM clear) * (1 + (SELECT count(*) FROM clear WHERE lead = floor((r.m - booked) / 7))) AS wm,
           (SELECT count(*) - count(m) FROM clear) * (1 + (SELECT count(*) FROM clear WHERE lead = floor((r.d - booked) / 7))) AS wd
    FROM readings r WHERE m <> d)
SELECT reservation_id, raw_text, m AS month_first_day, d AS day_first_day, CASE WHEN wm >= wd THEN m ELSE d END AS likelier_day,
       CASE WHEN wm + wd > 0 THEN greatest(wm, wd) / CAST(wm + wd AS DOUBLE) END AS probability
FROM weighed
