-- uses: item_report
SELECT upper(upc) AS lookup_key, brand, size AS system_size, name, sub_dept AS curr_sub_dept, sub_dept_name AS curr_sub_dept_name,
       ab_unit AS curr_case_pack, ab_cost AS curr_case_cost, ab_retail AS curr_unit_retail, ab_supplier AS curr_supplier,
       ab_order_code AS curr_order_code, ab_tax AS curr_tax
FROM item_report WHERE upc <> ''
QUALIFY row_number() OVER (PARTITION BY upper(upc) ORDER BY sub_dept, scan_code) = 1
