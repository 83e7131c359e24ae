-- uses: request_answers
WITH yearly AS (
    SELECT form_id, year, count(*) AS size, coalesce(sum(measure_count), 0) AS subtotal
    FROM request_answers GROUP BY ALL
), summed AS (
    SELECT form_id, sum(size) AS size, list(subtotal ORDER BY year DESC) AS subtotals
    FROM yearly GROUP BY form_id
)
SELECT form_id, coalesce(size, 0)::BIGINT AS row_count,
       coalesce(list_sum(subtotals), 0)::BIGINT AS total,
       coalesce(len(subtotals), 0)::INTEGER AS years,
       100 * (subtotals[1] - subtotals[2]) / nullif(subtotals[2], 0) AS yoy_pct,
       coalesce(request_type IN (SELECT product || ' by LGA' FROM state_products)
                AND offence_category NOT IN ('', 'All categories'), false) AS category_ignored
FROM (SELECT DISTINCT * FROM request_forms) LEFT JOIN summed USING (form_id)
