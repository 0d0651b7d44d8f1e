SELECT inv_fml_fk, inv_fml_cfk, count(DISTINCT (inv_pk, inv_cpk)) AS n_items, count(*) AS n_rows
FROM inventory_master m
WHERE inv_fml_fk IS NOT NULL AND inv_fml_cfk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM family_lines f WHERE f.fml_pk = m.inv_fml_fk AND f.fml_cpk = m.inv_fml_cfk)
GROUP BY ALL
