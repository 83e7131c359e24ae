-- uses: workbook_headings
WITH headers AS (
    SELECT release_id, sheet, min(cell_no) AS cell_no,
           CASE sheet WHEN 'Table 6' THEN jurisdiction ELSE financial_year END AS heading,
           CASE sheet WHEN 'Table 6' THEN 8 ELSE 17 END AS needed
    FROM workbook_headings
    WHERE row_idx = 5 AND heading IS NOT NULL
    GROUP BY ALL
), leading_headers AS (
    SELECT * FROM headers
    QUALIFY row_number() OVER (PARTITION BY release_id, sheet ORDER BY cell_no) <= needed
), count_columns AS (
    SELECT *, max(cell_no) OVER sheet AS last_cell_no, min(cell_no) OVER sheet AS first_cell_no
    FROM leading_headers
    WINDOW sheet AS (PARTITION BY release_id, sheet)
    QUALIFY count(*) OVER sheet = needed
), data_rows AS (
    SELECT r.*, stub.label, stub.offence_level AS row_level,
           min(CASE stub.offence_level WHEN 'total' THEN r.row_idx END)
               OVER (PARTITION BY r.release_id, r.sheet) AS first_total,
           last_value(CASE r.sheet WHEN 'Table 8' THEN opener.sex ELSE opener.jurisdiction END
                      IGNORE NULLS)
               OVER (PARTITION BY r.release_id, r.sheet ORDER BY r.row_idx) AS section
    FROM sheet_rows AS r
    LEFT JOIN (FROM workbook_headings WHERE cell_no = 1) AS stub USING (release_id, sheet, row_idx)
    LEFT JOIN (FROM workbook_headings WHERE cell_no = 2) AS opener
        USING (release_id, sheet, row_idx)
    WHERE r.row_idx >= CASE r.sheet WHEN 'Table 6' THEN 7 ELSE 6 END
), figures AS (
    SELECT release_id, row_idx, workbook AS source_workbook, sheet AS source_table,
           heading, section, label, row_level, first_total, cell_no = last_cell_no AS is_last,
           try_cast(regexp_extract(
               cells[cell_no], '^[\s\v\x85\pZ]*([+-]?\d{1,12})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS n,
           try_cast(regexp_extract(
               cells[cell_no + last_cell_no - first_cell_no + 1],
               '^[\s\v\x85\pZ]*([+-]?\d{1,12}(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS rate
    FROM data_rows JOIN count_columns USING (release_id, sheet)
), records AS (
    SELECT *, heading AS financial_year, 'Merovia' AS jurisdiction, 'Persons' AS sex,
           'All ages 10+' AS age_group, row_level AS offence_level
    FROM figures
    WHERE source_table = 'Table 1'
      AND (row_idx = first_total AND coalesce(n, rate) IS NOT NULL
           OR row_idx < first_total AND row_level = 'division' AND is_last)
    UNION ALL
    SELECT *, '2024–25', heading, 'Persons', 'All ages 10+', row_level FROM figures
    WHERE source_table = 'Table 6' AND row_level IS NOT NULL
      AND row_idx <= coalesce(first_total, row_idx)
    UNION ALL
    SELECT *, heading, 'Corvale', section, 'All ages 10+', 'total' FROM figures
    WHERE source_table = 'Table 8' AND row_level = 'total' AND section IS NOT NULL
      AND coalesce(n, rate) IS NOT NULL
    UNION ALL
    SELECT *, heading, section, 'Persons', 'Youth 10-17', 'total' FROM figures
    WHERE source_table = 'Table 20' AND label ILIKE 'youth offender%' AND section IS NOT NULL
      AND coalesce(n, rate) IS NOT NULL
)
SELECT release_id, source_workbook, source_table, financial_year,
       2000 + right(financial_year, 2)::INTEGER AS year_end, jurisdiction, sex, age_group,
       CASE offence_level WHEN 'total' THEN 'Total' ELSE label END AS principal_offence,
       offence_level, n AS offender_count, rate AS rate_per_100000_age_10_plus, row_idx
FROM records
