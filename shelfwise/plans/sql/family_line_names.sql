SELECT k.inv_pk, k.inv_cpk, k.inv_fml_fk, k.inv_fml_cfk, f.family_line, f.fml_pk IS NOT NULL AS has_family_line
FROM (SELECT DISTINCT inv_pk, inv_cpk, inv_fml_fk, inv_fml_cfk FROM inventory_master) k
LEFT JOIN (SELECT fml_pk, fml_cpk, min(fml_name) AS family_line FROM family_lines GROUP BY ALL) f
    ON f.fml_pk = k.inv_fml_fk AND f.fml_cpk = k.inv_fml_cfk
