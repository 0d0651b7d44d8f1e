-- uses: item_report, price_audit
SELECT line_id, sheet_id, line_no, vendor, upc, matched, curr_case_cost, new_case_cost,
       curr_unit_retail, new_unit_retail, curr_gm, new_gm
FROM price_audit
WHERE line_id IN (
    SELECT line_id FROM price_sheet_lines
    QUALIFY row_number() OVER (PARTITION BY sheet_id, line_no ORDER BY received_at DESC, line_id DESC) = 1
)
