WITH every_cell AS (
    SELECT release_id, sheet, row_idx, coalesce(cells[1], '') = '' AS starts_empty,
           generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS raw_text
    FROM sheet_rows
), labelled AS (
    SELECT *, trim(regexp_replace(
                  regexp_replace(replace(raw_text, '®', ''), '\([A-Za-z]{1,3}\)', '', 'g'),
                  '[\s\v\x85\pZ]+', ' ', 'g'), ' .') AS label
    FROM every_cell
    WHERE raw_text IS NOT NULL AND (cell_no = 1 OR row_idx = 5 OR (cell_no = 2 AND starts_empty))
)
SELECT labelled.*,
       CASE WHEN label ILIKE 'total%' THEN 'total'
            WHEN label ILIKE 'fare evasion%' THEN 'other'
            WHEN regexp_matches(label, '^\d{2}($|[^\pL\pN_])') THEN 'division'
            WHEN regexp_matches(label, '^\d{3}($|[^\pL\pN_])') THEN 'subdivision'
       END AS offence_level,
       CASE kind WHEN 'jurisdiction' THEN canonical END AS jurisdiction,
       CASE kind WHEN 'sex' THEN canonical END AS sex,
       nullif(regexp_extract(regexp_replace(raw_text, '[-—]', '–', 'g'), '20\d\d–\d\d'), '')
           AS financial_year
FROM labelled LEFT JOIN label_aliases ON lower(label) = spelling
