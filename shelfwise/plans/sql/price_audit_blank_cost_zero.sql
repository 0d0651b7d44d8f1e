-- uses: item_report
SELECT s.line_id, s.sheet_id, s.line_no, s.vendor, s.upc, r.k IS NOT NULL AS matched,
       r.brand, s.description, s.size_uom, r.size AS system_size, r.name,
       r.ab_unit AS curr_case_pack, s.new_case_pack, r.ab_cost AS curr_case_cost, s.new_case_cost,
       r.ab_retail AS curr_unit_retail, coalesce(s.new_unit_retail, r.ab_retail) AS new_unit_retail, s.srp,
       CAST(r.ab_retail - r.ab_cost AS DOUBLE) / CAST(nullif(r.ab_retail, 0) AS DOUBLE) AS curr_gm,
       CAST(coalesce(s.new_unit_retail, r.ab_retail) - coalesce(s.new_case_cost, 0) AS DOUBLE)
           / CAST(nullif(coalesce(s.new_unit_retail, r.ab_retail), 0) AS DOUBLE) AS new_gm,
       r.ab_supplier AS curr_supplier, s.new_supplier, r.ab_order_code AS curr_order_code, s.new_order_code,
       r.sub_dept AS curr_sub_dept, s.new_sub_dept, r.sub_dept_name AS curr_sub_dept_name, s.new_sub_dept_name,
       r.ab_tax AS curr_tax, s.new_tax
FROM (
    SELECT *, CASE WHEN upc IS NULL OR upc = '' THEN NULL
                   WHEN regexp_full_match(upc, '[0-9]+') THEN coalesce(nullif(ltrim(upc, '0'), ''), '0')
                   ELSE upper(upc) END AS k
    FROM price_sheet_lines
) s
LEFT JOIN (
    SELECT upper(upc) AS k, * FROM item_report WHERE upc <> ''
    QUALIFY row_number() OVER (PARTITION BY upper(upc) ORDER BY sub_dept, scan_code) = 1
) r ON r.k = s.k
