-- uses: request_form_options, state_products
WITH checks AS (
    SELECT DISTINCT form_id,
           request_type = 'Recorded offences by offence division'
               OR request_type IN (SELECT product || ' by LGA' FROM state_products) AS type_ok,
           coalesce(lga IN (SELECT choice FROM request_form_options WHERE field = 'lga'), false)
               AS area_ok,
           coalesce(offence_category, '') = '' OR offence_category IN (
               SELECT choice FROM request_form_options WHERE field = 'offence_category'
           ) AS category_ok,
           coalesce(start_year <= end_year AND start_year IN (SELECT year FROM lga_offences)
                    AND end_year IN (SELECT year FROM lga_offences), false) AS years_ok
    FROM request_forms
)
SELECT *, type_ok AND area_ok AND category_ok AND years_ok AS valid FROM checks
