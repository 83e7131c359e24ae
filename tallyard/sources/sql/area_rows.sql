-- uses: typed_totals
SELECT * FROM typed_totals
WHERE year IS NOT NULL AND local_government_area <> '' AND local_government_area NOT ILIKE 'total'
