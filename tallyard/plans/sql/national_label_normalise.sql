-- uses: workbook_headings
SELECT raw_text, count(*) AS occurrences, label, offence_level, jurisdiction, sex, financial_year,
       2000 + right(financial_year, 2)::INTEGER AS year_end
FROM workbook_headings
GROUP BY ALL
