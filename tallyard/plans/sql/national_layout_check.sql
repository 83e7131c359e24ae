-- uses: workbook_headings
WITH expected AS (
    SELECT DISTINCT release_id, unnest(['Table 1', 'Table 6', 'Table 8', 'Table 20']) AS sheet
    FROM sheet_rows
), sizes AS (
    SELECT release_id, sheet, count(*) AS size FROM sheet_rows GROUP BY ALL
), found AS (
    SELECT release_id, sheet,
           count(DISTINCT CASE sheet WHEN 'Table 6' THEN jurisdiction ELSE financial_year END)
               FILTER (row_idx = 5) AS headers,
           bool_or(row_idx >= 6 AND cell_no = 1 AND offence_level = 'total') AS has_total
    FROM workbook_headings GROUP BY ALL
)
SELECT release_id, sheet, coalesce(size, 0) AS row_count,
       coalesce(headers, 0)::INTEGER AS headers_found,
       CASE WHEN size IS NULL THEN 'missing'
            WHEN headers_found < CASE sheet WHEN 'Table 6' THEN 8 ELSE 17 END THEN 'bad_header'
            WHEN sheet = 'Table 1' AND has_total IS NOT TRUE THEN 'no_total'
            ELSE 'ok' END AS status
FROM expected
LEFT JOIN sizes USING (release_id, sheet)
LEFT JOIN found USING (release_id, sheet)
