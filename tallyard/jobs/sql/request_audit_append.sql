-- uses: request_summaries
WITH logged AS (
    SELECT request_id[:8] AS prefix, max(try_cast(request_id[9:] AS BIGINT)) AS highest
    FROM data_requests GROUP BY ALL
), forms AS (
    SELECT DISTINCT *, strftime(submitted_at, 'DR-%Y-') AS prefix FROM request_forms
)
SELECT * FROM data_requests
UNION ALL
SELECT prefix || printf('%04d', coalesce(highest, 0) + row_number()
                                OVER (PARTITION BY prefix ORDER BY submitted_at, form_id)),
       submitted_at, request_type, offence_category, lga, start_year, end_year, output_format,
       CASE row_count WHEN 0 THEN 'no_rows' ELSE 'completed' END, row_count, 'total=' || total
FROM forms JOIN request_summaries USING (form_id) LEFT JOIN logged USING (prefix)
