SELECT name_key, town_key, CAST(count(DISTINCT (care_centre_name, town)) AS BIGINT) AS variants,
       CAST(count(DISTINCT datasource) AS BIGINT) AS regions
FROM (
    SELECT datasource, care_centre_name, town,
           nullif(upper(regexp_replace(care_centre_name, '^\s+|\s+$', '', 'g')), '') AS name_key,
           nullif(upper(regexp_replace(town, '^\s+|\s+$', '', 'g')), '') AS town_key
    FROM (SELECT 'NYR' AS datasource, care_centre_name, town FROM nyr_care_centre
          UNION ALL
          SELECT 'WYR', care_centre_name, town FROM wyr_care_centre)
)
WHERE name_key IS NOT NULL
GROUP BY name_key, town_key
HAVING count(DISTINCT (care_centre_name, town)) >= 2
