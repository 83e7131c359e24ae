-- uses: area_rows, typed_offences
WITH choices (field, choice) AS (
    VALUES ('lga', 'All LGAs'), ('offence_category', 'All categories')
    UNION
    SELECT 'lga', local_government_area FROM area_rows WHERE product = 'Recorded offences'
    UNION
    SELECT 'offence_category', offence_division FROM typed_offences
    UNION
    SELECT 'year', year::VARCHAR FROM typed_offences
)
SELECT field,
       row_number() OVER (
           PARTITION BY field
           ORDER BY CASE field WHEN 'year' THEN try_cast(choice AS INTEGER)
                               WHEN 'lga' THEN (choice <> 'All LGAs')::INTEGER
                               ELSE (choice <> 'All categories')::INTEGER END,
                    choice
       ) AS position_no,
       choice
FROM choices
WHERE choice IS NOT NULL
