-- uses: quality_profile
SELECT table_name, row_count,
       (SELECT count(*) FROM profiled_rows AS r
        WHERE r.table_name = p.table_name AND coalesce(row_key[2], '') = '') AS missing_lga,
       missing_count, negative_count, negative_rate, duplicate_keys, min_year, max_year
FROM quality_profile AS p
WHERE table_name IN ('lga_offence_totals', 'lga_offences')
