SELECT submitted_at::DATE AS request_day, request_type, count(DISTINCT form_id) AS forms,
       count(DISTINCT form_id) FILTER (wants_file) AS file_forms,
       count(DISTINCT form_id) FILTER (lga = 'All LGAs') AS all_area_forms
FROM request_forms
GROUP BY ALL
