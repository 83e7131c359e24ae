-- uses: request_answers
SELECT * EXCLUDE (wants_file) FROM request_answers WHERE wants_file
