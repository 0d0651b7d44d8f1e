SELECT pi1_description AS sub_dept, list_sort(list(DISTINCT pi2_description) FILTER (WHERE pi2_description IS NOT NULL)) AS names,
       bool_or(pi2_description IS NULL) AS has_null, count(*) AS n_rows
FROM inventory_master WHERE pi1_description IS NOT NULL
GROUP BY pi1_description
HAVING count(DISTINCT pi2_description) + max(CASE WHEN pi2_description IS NULL THEN 1 ELSE 0 END) >= 2
