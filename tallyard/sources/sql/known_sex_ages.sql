-- uses: typed_ages
SELECT *, CASE WHEN youth THEN 'Youth (10-17)' ELSE 'Adult (18+)' END AS age_band
FROM typed_ages
WHERE year IS NOT NULL AND lower(sex) IN ('males', 'females')
  AND lower(age_group) IS DISTINCT FROM 'total'
