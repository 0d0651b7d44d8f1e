-- uses: item_report, price_audit, current_audit_lines
SELECT line_id, attribute, vendor, upc, curr_value, new_value FROM (
    SELECT line_id, 'supplier' AS attribute, vendor, upc, curr_supplier AS curr_value, new_supplier AS new_value FROM current_audit_lines WHERE matched
    UNION ALL SELECT line_id, 'order_code', vendor, upc, curr_order_code, new_order_code FROM current_audit_lines WHERE matched
    UNION ALL SELECT line_id, 'sub_dept', vendor, upc, curr_sub_dept, new_sub_dept FROM current_audit_lines WHERE matched
    UNION ALL SELECT line_id, 'sub_dept_name', vendor, upc, curr_sub_dept_name, new_sub_dept_name FROM current_audit_lines WHERE matched
    UNION ALL SELECT line_id, 'tax', vendor, upc, curr_tax, new_tax FROM current_audit_lines WHERE matched
)
WHERE new_value IS NOT NULL AND trim(new_value, E' \t\n\r') <> ''
  AND lower(trim(curr_value, E' \t\n\r')) IS DISTINCT FROM lower(trim(new_value, E' \t\n\r'))
