SELECT department, inv_sto_fk, count(*) AS n_items, count(*) FILTER (WHERE disc) AS n_discontinued, count(*) FILTER (WHERE NOT sold) AS n_never_sold
FROM (
    SELECT coalesce(dpt_name, '') AS department, inv_sto_fk, inv_pk, inv_cpk,
           bool_or(coalesce(inv_discontinued = 1, false)) AS disc, bool_or(sil_lastsold IS NOT NULL) AS sold
    FROM inventory_master GROUP BY ALL
) GROUP BY ALL
