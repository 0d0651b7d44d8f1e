SELECT k.inv_pk, k.inv_cpk, coalesce(a.tax, '') AS ab_tax, coalesce(v.tax, '') AS vic_tax, coalesce(p.tax, '') AS ptc_tax
FROM (SELECT DISTINCT inv_pk, inv_cpk FROM inventory_master) k
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk, string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST' ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL AND ilt_sto_fk = 12) GROUP BY ALL
) a ON a.ilt_inv_fk = k.inv_pk AND a.ilt_inv_cfk = k.inv_cpk
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk, string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST' WHEN ilt_tax_fk = 7 THEN 'PST' ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL AND ilt_sto_fk = 9) GROUP BY ALL
) v ON v.ilt_inv_fk = k.inv_pk AND v.ilt_inv_cfk = k.inv_cpk
LEFT JOIN (
    SELECT ilt_inv_fk, ilt_inv_cfk, string_agg(CASE WHEN ilt_tax_fk = 2 THEN 'GST' WHEN ilt_tax_fk = 5 THEN 'HST' ELSE CAST(ilt_tax_fk AS VARCHAR) END, '+' ORDER BY ilt_tax_fk) AS tax
    FROM (SELECT DISTINCT ilt_inv_fk, ilt_inv_cfk, ilt_tax_fk FROM item_tax_links WHERE ilt_tax_fk IS NOT NULL AND ilt_sto_fk = 6) GROUP BY ALL
) p ON p.ilt_inv_fk = k.inv_pk AND p.ilt_inv_cfk = k.inv_cpk
