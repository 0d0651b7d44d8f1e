-- uses: item_report, price_audit, current_audit_lines
SELECT line_id, sheet_id, line_no, vendor, upc, curr_gm, new_gm, new_gm - curr_gm AS gm_change
FROM current_audit_lines
WHERE curr_gm IS NOT NULL AND new_gm IS NOT NULL AND curr_gm - new_gm > 0.05
