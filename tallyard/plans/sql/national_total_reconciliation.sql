-- uses: national_principal_offences
WITH sums AS (
    SELECT release_id, source_table, jurisdiction,
           sum(offender_count) FILTER (offence_level = 'total')::BIGINT AS printed_total,
           count(*) FILTER (offence_level = 'division') AS divisions,
           count(*) FILTER (offence_level = 'division' AND offender_count IS NULL)
               AS withheld_divisions,
           sum(offender_count) FILTER (offence_level = 'division')::BIGINT AS division_sum
    FROM national_principal_offences GROUP BY ALL
)
SELECT *, printed_total - division_sum AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM sums
