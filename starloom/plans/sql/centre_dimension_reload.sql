, north_centres AS (
    SELECT row_number() OVER (ORDER BY care_centre_name, town NULLS LAST) AS care_centre_id,
           care_centre_name, town
    FROM (SELECT DISTINCT care_centre_name, town FROM keyed
          WHERE care_centre_name IS NOT NULL AND datasource = 'NYR')
),
added AS (
    SELECT (SELECT coalesce(max(care_centre_id), 0) FROM north_centres)
               + row_number() OVER (ORDER BY care_centre_name, town NULLS LAST) AS care_centre_id,
           care_centre_name, town
    FROM centre_dim c
    WHERE NOT EXISTS (SELECT 1 FROM north_centres n WHERE n.care_centre_name = c.care_centre_name
                                                      AND n.town IS NOT DISTINCT FROM c.town)
)
SELECT * FROM north_centres UNION ALL SELECT * FROM added
