SELECT line_id, sheet_id, vendor, received_at, effective_date, line_no, upc, description, size_uom,
       new_case_pack, new_case_cost, new_unit_retail, srp, new_supplier, new_order_code,
       new_sub_dept, new_sub_dept_name, new_tax
FROM price_sheet_lines
QUALIFY row_number() OVER (PARTITION BY sheet_id, line_no ORDER BY received_at DESC, line_id DESC) = 1
