-- uses: typed_offences
SELECT * FROM typed_offences
