SELECT inv_scancode AS scan_code, count(DISTINCT (inv_pk, inv_cpk)) AS n_items, count(*) AS n_rows,
       count(DISTINCT inv_sto_fk) AS n_stores,
       list_sort(list(DISTINCT {'inv_pk': inv_pk, 'inv_cpk': inv_cpk})) AS items
FROM inventory_master WHERE inv_scancode <> ''
GROUP BY inv_scancode HAVING count(DISTINCT (inv_pk, inv_cpk)) >= 2
