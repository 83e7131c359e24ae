-- uses: dated_offences
WITH counts AS (
    SELECT year, coalesce(sum(n), 0)::BIGINT AS measure_count,
           coalesce(sum(n) FILTER (investigation_status = 'Unsolved'), 0) AS unsolved,
           coalesce(sum(n) FILTER (investigation_status = 'Sent to court'), 0) AS court,
           coalesce(sum(n) FILTER (investigation_status = 'Warning given'), 0) AS warned,
           coalesce(sum(n) FILTER (investigation_status = 'Awaiting decision'), 0) AS waiting,
           coalesce(sum(n) FILTER (investigation_status = 'Closed otherwise'), 0) AS closed
    FROM dated_offences GROUP BY year
)
SELECT year, measure_count,
       100 * unsolved / nullif(measure_count, 0) AS unsolved_pct,
       100 * court / nullif(measure_count, 0) AS sent_to_court_pct,
       100 * warned / nullif(measure_count, 0) AS warning_given_pct,
       100 * waiting / nullif(measure_count, 0) AS awaiting_decision_pct,
       100 * closed / nullif(measure_count, 0) AS closed_otherwise_pct,
       100 * (measure_count - unsolved - court - warned - waiting - closed)
           / nullif(measure_count, 0) AS other_pct
FROM counts
