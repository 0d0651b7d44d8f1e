SELECT line_id, sheet_id, line_no, reason IS NULL AS valid, reason
FROM (
    SELECT line_id, sheet_id, line_no,
           CASE WHEN upc IS NULL OR trim(upc, E' \t\n\r') = '' THEN 'no_upc'
                WHEN new_case_pack <= 0 THEN 'bad_pack'
                WHEN new_case_cost < 0 OR new_unit_retail < 0 OR srp < 0 THEN 'negative_amount' END AS reason
    FROM price_sheet_lines
)
