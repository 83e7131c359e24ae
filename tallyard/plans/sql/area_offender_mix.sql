-- uses: typed_offenders
WITH sums AS (
    SELECT year, local_government_area, 'sex' AS breakdown, sex AS label,
           sum(n)::BIGINT AS measure_count
    FROM typed_offenders GROUP BY ALL
    UNION ALL
    SELECT year, local_government_area, 'offence_division', offence_division, sum(n)::BIGINT
    FROM typed_offenders GROUP BY ALL
)
SELECT *, 100 * measure_count / nullif(sum(measure_count) OVER whole, 0) AS share_pct
FROM sums
WHERE year IS NOT NULL AND local_government_area <> ''
WINDOW whole AS (PARTITION BY year, local_government_area, breakdown)
