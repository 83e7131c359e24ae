-- uses: printed_records
SELECT * EXCLUDE (row_idx) FROM printed_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY release_id, source_table, financial_year, jurisdiction, sex, age_group,
                 principal_offence
    ORDER BY row_idx
)
