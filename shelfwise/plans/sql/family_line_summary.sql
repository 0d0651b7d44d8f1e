SELECT f.fml_pk, f.fml_cpk, f.fml_name, coalesce(u.n_items, 0) AS n_items, coalesce(u.n_rows, 0) AS n_rows,
       coalesce(u.n_stores, 0) AS n_stores, u.last_sold
FROM (SELECT fml_pk, fml_cpk, min(fml_name) AS fml_name FROM family_lines GROUP BY ALL) f
LEFT JOIN (
    SELECT inv_fml_fk, inv_fml_cfk, count(DISTINCT (inv_pk, inv_cpk)) AS n_items, count(*) AS n_rows,
           count(DISTINCT inv_sto_fk) AS n_stores, max(CAST(sil_lastsold AS DATE)) AS last_sold
    FROM inventory_master GROUP BY ALL
) u ON u.inv_fml_fk = f.fml_pk AND u.inv_fml_cfk = f.fml_cpk
