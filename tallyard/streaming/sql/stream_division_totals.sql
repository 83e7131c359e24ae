-- uses: offence_revision_upsert
SELECT year, offence_division, count(*) AS cells, sum(offence_count)::BIGINT AS measure_count
FROM offence_revision_upsert
GROUP BY ALL
