-- uses: national_records
SELECT * FROM national_records
