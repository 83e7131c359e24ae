-- uses: request_answers
SELECT form_id, year, count(*) AS row_count, coalesce(sum(measure_count), 0)::BIGINT AS total
FROM request_answers
GROUP BY ALL
