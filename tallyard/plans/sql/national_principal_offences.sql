-- uses: national_records
SELECT release_id, source_table, jurisdiction,
       row_number() OVER (
           PARTITION BY release_id, source_table, jurisdiction
           ORDER BY offence_level, offender_count DESC NULLS LAST, principal_offence
       )::INTEGER AS position_no,
       principal_offence, offence_level, offender_count, rate_per_100000_age_10_plus
FROM national_records
WHERE source_table IN ('Table 1', 'Table 6') AND financial_year = '2024–25'
  AND offence_level IN ('division', 'total')
