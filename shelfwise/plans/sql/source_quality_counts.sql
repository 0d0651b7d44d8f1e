SELECT 'inventory_master' AS table_name, 'repeated_row' AS check_name,
       (SELECT count(*) FROM inventory_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_master)) AS n
UNION ALL SELECT 'inventory_master', 'blank_scan_code', count(*) FILTER (WHERE coalesce(inv_scancode, '') = '') FROM inventory_master
UNION ALL SELECT 'inventory_master', 'second_offer', count(*) FROM (
    SELECT inv_pk, inv_cpk, inv_sto_fk FROM (
        SELECT DISTINCT inv_pk, inv_cpk, inv_sto_fk, ven_companyname, ord_supplierstocknumber, inv_lastcost,
               sib_baseprice, ord_quantityinorderunit FROM inventory_master)
    GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'inventory_master', 'dangling_family', count(*) FROM inventory_master m
    WHERE inv_fml_fk IS NOT NULL AND inv_fml_cfk IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM family_lines f WHERE f.fml_pk = m.inv_fml_fk AND f.fml_cpk = m.inv_fml_cfk)
UNION ALL SELECT 'inventory_master', 'sale_after_as_of', count(*) FILTER (WHERE sil_lastsold >= TIMESTAMP '2025-11-01') FROM inventory_master
UNION ALL SELECT 'inventory_master', 'never_sold', count(*) FILTER (WHERE sil_lastsold IS NULL) FROM inventory_master
UNION ALL SELECT 'item_tax_links', 'orphan_link', count(*) FROM item_tax_links l
    WHERE NOT EXISTS (SELECT 1 FROM inventory_master m
                      WHERE m.inv_pk = l.ilt_inv_fk AND m.inv_cpk = l.ilt_inv_cfk AND m.inv_sto_fk = l.ilt_sto_fk)
UNION ALL SELECT 'item_tax_links', 'null_code', count(*) FILTER (WHERE ilt_tax_fk IS NULL) FROM item_tax_links
UNION ALL SELECT 'family_lines', 'repeated_key', count(*) - count(DISTINCT (fml_pk, fml_cpk)) FROM family_lines
UNION ALL SELECT 'price_sheet_lines', 'resent_line', coalesce(sum(k), 0) FROM (
    SELECT count(*) AS k FROM price_sheet_lines GROUP BY sheet_id, line_no HAVING count(*) > 1)
