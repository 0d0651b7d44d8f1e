-- uses: item_report
SELECT r.scan_code, r.ab_supplier, r.vic_supplier, r.ptc_supplier, CAST(n.n AS INTEGER) AS n_suppliers
FROM item_report r JOIN (
    SELECT scan_code, count(DISTINCT s) AS n FROM (
        SELECT scan_code, lower(trim(ab_supplier, E' \t\n\r')) AS s FROM item_report
        UNION ALL SELECT scan_code, lower(trim(vic_supplier, E' \t\n\r')) FROM item_report
        UNION ALL SELECT scan_code, lower(trim(ptc_supplier, E' \t\n\r')) FROM item_report
    ) WHERE s <> '' GROUP BY scan_code HAVING count(DISTINCT s) >= 2
) n ON n.scan_code = r.scan_code
