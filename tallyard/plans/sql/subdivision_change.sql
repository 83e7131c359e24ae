-- uses: dated_offences
WITH yearly AS (
    SELECT year, offence_division, offence_subdivision, sum(n)::BIGINT AS n, sum(rate) AS rate
    FROM dated_offences GROUP BY ALL
)
SELECT offence_division, offence_subdivision, s.year AS start_year, e.year AS end_year,
       s.n AS start_count, e.n AS end_count, e.n - s.n AS change_count,
       100 * (e.n - s.n) / nullif(s.n, 0) AS change_pct, s.rate AS start_rate, e.rate AS end_rate
FROM yearly AS s JOIN yearly AS e USING (offence_division, offence_subdivision)
WHERE s.year = (SELECT min(year) FROM yearly) AND e.year = (SELECT max(year) FROM yearly)
