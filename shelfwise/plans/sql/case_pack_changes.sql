-- uses: item_report, price_audit, current_audit_lines
SELECT line_id, vendor, upc, curr_case_pack, new_case_pack,
       CAST(new_case_pack AS DOUBLE) / CAST(nullif(curr_case_pack, 0) AS DOUBLE) AS pack_ratio
FROM current_audit_lines
WHERE matched AND curr_case_pack IS NOT NULL AND new_case_pack IS NOT NULL AND curr_case_pack <> new_case_pack
