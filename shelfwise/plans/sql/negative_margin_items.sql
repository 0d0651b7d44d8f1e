-- uses: item_report
SELECT * FROM (
    SELECT scan_code, 'ab' AS store, upc, name, sub_dept, ab_cost AS cost, ab_retail AS retail, ab_margin AS margin, ab_supplier AS supplier FROM item_report
    UNION ALL SELECT scan_code, 'vic', upc, name, sub_dept, vic_cost, vic_retail, vic_margin, vic_supplier FROM item_report
    UNION ALL SELECT scan_code, 'ptc', upc, name, sub_dept, ptc_cost, ptc_retail, ptc_margin, ptc_supplier FROM item_report
) WHERE margin < 0
