-- uses: national_records
WITH chosen AS (
    SELECT *, rate_per_100000_age_10_plus AS figure FROM national_records
    WHERE source_table IN ('Table 1', 'Table 6') AND offence_level = 'total'
      AND financial_year = '2024–25'
    UNION ALL
    SELECT *, offender_count FROM national_records
    WHERE source_table = 'Table 20'
    QUALIFY year_end = max(year_end) OVER (PARTITION BY release_id)
)
SELECT release_id, source_table, age_group, financial_year, jurisdiction, offender_count,
       rate_per_100000_age_10_plus,
       CASE WHEN jurisdiction <> 'Merovia' AND figure IS NOT NULL THEN (
           SELECT 1 + count(*) FROM chosen AS other
           WHERE other.release_id = own.release_id AND other.age_group = own.age_group
             AND other.jurisdiction <> 'Merovia' AND other.figure > own.figure
       ) END::INTEGER AS rank_no
FROM chosen AS own
