WITH spelt_centres AS (
    SELECT upper(regexp_replace(care_centre_name, '^\s+|\s+$', '', 'g')) AS name,
           nullif(upper(regexp_replace(town, '^\s+|\s+$', '', 'g')), '') AS town,
           (SELECT count(*) FROM nyr_ward w WHERE w.care_centre_id = c.care_centre_id) AS wards
    FROM nyr_care_centre c
    UNION ALL
    SELECT upper(regexp_replace(care_centre_name, '^\s+|\s+$', '', 'g')),
           nullif(upper(regexp_replace(town, '^\s+|\s+$', '', 'g')), ''),
           (SELECT count(*) FROM wyr_ward w WHERE w.care_id = c.care_id)
    FROM wyr_care_centre c
), spellings AS (
    SELECT name, town, CAST(sum(wards) AS BIGINT) AS wards,
           list_append([name[:i - 1] || name[i + 1:] FOR i IN range(1, length(name) + 1)
                        IF NOT regexp_matches(name[i], '[0-9]')], name) AS rests
    FROM spelt_centres WHERE length(name) >= 5 GROUP BY name, town
)
SELECT a.town, a.name AS likely_name, a.wards AS likely_wards, b.name AS doubtful_name,
       b.wards AS doubtful_wards
FROM spellings a JOIN spellings b
  ON a.name <> b.name AND a.town IS NOT DISTINCT FROM b.town AND list_has_any(a.rests, b.rests)
 AND (a.wards > b.wards OR (a.wards = b.wards AND a.name < b.name))
