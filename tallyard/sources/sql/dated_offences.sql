-- uses: typed_offences
SELECT *, offence_count AS n, rate_per_100_000_population AS rate
FROM typed_offences
WHERE year IS NOT NULL
