-- Monthly item report at as_of 2025-11-01 (cutoff 2024-11-01).
SELECT w.scan_code,
       CASE WHEN regexp_full_match(w.scan_code, '[0-9]+')
            THEN coalesce(nullif(ltrim(w.scan_code, '0'), ''), '0') ELSE w.scan_code END AS upc,
       coalesce(w.brd_name, '') AS brand, coalesce(w.inv_name, '') AS name, coalesce(w.inv_size, '') AS size,
       coalesce(w.dpt_name, '') AS department, coalesce(w.pi1_description, '') AS sub_dept,
       coalesce(w.pi2_description, '') AS sub_dept_name, coalesce(f.family_line, '') AS family_line,
       coalesce(w.inv_memo, '') AS linked_item, w.inv_discontinued AS disco, w.sold_on AS last_sold,
       CASE WHEN w.sold_on > DATE '2024-11-01' THEN 'No' ELSE 'Yes' END AS zero_mover,
       a.inv_lastcost AS ab_cost, a.sib_baseprice AS ab_retail,
       CAST(a.sib_baseprice - a.inv_lastcost AS DOUBLE) / CAST(nullif(a.sib_baseprice, 0) AS DOUBLE) AS ab_margin,
       coalesce(a.ven_companyname, '') AS ab_supplier, coalesce(a.ord_supplierstocknumber, '') AS ab_order_code,
       a.ord_quantityinorderunit AS ab_unit, coalesce(ta.tax, '') AS ab_tax,
       v.inv_lastcost AS vic_cost, v.sib_baseprice AS vic_retail,
       CAST(v.sib_baseprice - v.inv_lastcost AS DOUBLE) / CAST(nullif(v.sib_baseprice, 0) AS DOUBLE) AS vic_margin,
       coalesce(v.ven_companyname, '') AS vic_supplier, coalesce(v.ord_supplierstocknumber, '') AS vic_order_code,
       v.ord_quantityinorderunit AS vic_unit, coalesce(tv.tax, '') AS vic_tax,
       p.inv_lastcost AS ptc_cost, p.sib_baseprice AS ptc_retail,
       CAST(p.sib_baseprice - p.inv_lastcost AS DOUBLE) / CAST(nullif(p.sib_baseprice, 0) AS DOUBLE) AS ptc_margin,
       coalesce(p.ven_companyname, '') AS ptc_supplier, coalesce(p.ord_supplierstocknumber, '') AS ptc_order_code,
       p.ord_quantityinorderunit AS ptc_unit, coalesce(tp.tax, '') AS ptc_tax
FROM (
    SELECT *, coalesce(inv_scancode, '') AS scan_code, CAST(sil_lastsold AS DATE) AS sold_on
    FROM inventory_master
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(inv_scancode, '')
        ORDER BY CAST(sil_lastsold AS DATE) DESC NULLS LAST, inv_pk, inv_cpk, inv_sto_fk,
                 brd_name NULLS FIRST, inv_name NULLS FIRST, inv_size NULLS FIRST, dpt_name NULLS FIRST,
                 pi1_description NULLS FIRST, pi2_description NULLS FIRST, inv_memo NULLS FIRST,
                 inv_discontinued NULLS FIRST, inv_fml_fk NULLS FIRST, inv_fml_cfk NULLS FIRST) = 1
) w
LEFT JOIN (
    SELECT * FROM inventory_master
    QUALIFY row_number() OVER (
        PARTITION BY inv_pk, inv_cpk, inv_sto_fk
        ORDER BY ven_companyname NULLS FIRST, ord_supplierstocknumber NULLS FIRST, inv_lastcost NULLS FIRST,
                 sib_baseprice NULLS FIRST, ord_quantityinorderunit NULLS FIRST) = 1
) a ON a.inv_pk = w.inv_pk AND a.inv_cpk = w.inv_cpk AND a.inv_sto_fk = 12
LEFT JOIN (
    SELECT * FROM inventory_master
    QUALIFY row_number() OVER (
        PARTITION BY inv_pk, inv_cpk, inv_sto_fk
        ORDER BY ven_companyname NULLS FIRST, ord_supplierstocknumber NULLS FIRST, inv_lastcost NULLS FIRST,
                 sib_baseprice NULLS FIRST, ord_quantityinorderunit NULLS FIRST) = 1
) v ON v.inv_pk = w.inv_pk AND v.inv_cpk = w.inv_cpk AND v.inv_sto_fk = 9
LEFT JOIN (
    SELECT * FROM inventory_master
    QUALIFY row_number() OVER (
        PARTITION BY inv_pk, inv_cpk, inv_sto_fk
        ORDER BY ven_companyname NULLS FIRST, ord_supplierstocknumber NULLS FIRST, inv_lastcost NULLS FIRST,
                 sib_baseprice NULLS FIRST, ord_quantityinorderunit NULLS FIRST) = 1
) p ON p.inv_pk = w.inv_pk AND p.inv_cpk = w.inv_cpk AND p.inv_sto_fk = 6
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk, ilt_sto_fk,
           string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST'
                           WHEN ilt_tax_fk = 7 AND ilt_sto_fk = 9 THEN 'PST'
                           WHEN ilt_tax_fk = 5 AND ilt_sto_fk = 6 THEN 'HST'
                           ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_sto_fk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL)
    GROUP BY ALL
) ta ON ta.ilt_inv_fk = w.inv_pk AND ta.ilt_inv_cfk = w.inv_cpk AND ta.ilt_sto_fk = 12
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk, ilt_sto_fk,
           string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST'
                           WHEN ilt_tax_fk = 7 AND ilt_sto_fk = 9 THEN 'PST'
                           WHEN ilt_tax_fk = 5 AND ilt_sto_fk = 6 THEN 'HST'
                           ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_sto_fk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL)
    GROUP BY ALL
) tv ON tv.ilt_inv_fk = w.inv_pk AND tv.ilt_inv_cfk = w.inv_cpk AND tv.ilt_sto_fk = 9
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk, ilt_sto_fk,
           string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST'
                           WHEN ilt_tax_fk = 7 AND ilt_sto_fk = 9 THEN 'PST'
                           WHEN ilt_tax_fk = 5 AND ilt_sto_fk = 6 THEN 'HST'
                           ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_sto_fk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL)
    GROUP BY ALL
) tp ON tp.ilt_inv_fk = w.inv_pk AND tp.ilt_inv_cfk = w.inv_cpk AND tp.ilt_sto_fk = 6
LEFT JOIN (SELECT fml_pk, fml_cpk, min(fml_name) AS family_line FROM family_lines GROUP BY ALL) f
    ON f.fml_pk = w.inv_fml_fk AND f.fml_cpk = w.inv_fml_cfk
