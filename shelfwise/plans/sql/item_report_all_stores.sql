-- uses: item_report, latest_per_scan_code
SELECT r.*,
       o.inv_lastcost AS whs_cost, o.sib_baseprice AS whs_retail,
       CAST(o.sib_baseprice - o.inv_lastcost AS DOUBLE) / CAST(nullif(o.sib_baseprice, 0) AS DOUBLE) AS whs_margin,
       coalesce(o.ven_companyname, '') AS whs_supplier, coalesce(o.ord_supplierstocknumber, '') AS whs_order_code,
       o.ord_quantityinorderunit AS whs_unit, coalesce(t.tax, '') AS whs_tax
FROM item_report r
JOIN latest_per_scan_code l ON l.scan_code = r.scan_code
LEFT JOIN (
    SELECT * FROM inventory_master WHERE inv_sto_fk = 3
    QUALIFY row_number() OVER (
        PARTITION BY inv_pk, inv_cpk
        ORDER BY ven_companyname NULLS FIRST, ord_supplierstocknumber NULLS FIRST, inv_lastcost NULLS FIRST,
                 sib_baseprice NULLS FIRST, ord_quantityinorderunit NULLS FIRST) = 1
) o ON o.inv_pk = l.inv_pk AND o.inv_cpk = l.inv_cpk
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk,
           string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST' ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL AND ilt_sto_fk = 3)
    GROUP BY ALL
) t ON t.ilt_inv_fk = l.inv_pk AND t.ilt_inv_cfk = l.inv_cpk
