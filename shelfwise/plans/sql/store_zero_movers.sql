SELECT s.inv_pk, s.inv_cpk, s.inv_sto_fk, s.last_sold,
       e.elsewhere_last_sold IS NOT NULL AS sold_elsewhere, e.elsewhere_last_sold
FROM (SELECT inv_pk, inv_cpk, inv_sto_fk, max(CAST(sil_lastsold AS DATE)) AS last_sold FROM inventory_master GROUP BY ALL) s
LEFT JOIN LATERAL (
    SELECT max(CAST(o.sil_lastsold AS DATE)) AS elsewhere_last_sold FROM inventory_master o
    WHERE o.inv_pk = s.inv_pk AND o.inv_cpk = s.inv_cpk AND o.inv_sto_fk <> s.inv_sto_fk
      AND CAST(o.sil_lastsold AS DATE) > DATE '2024-11-01'
) e ON TRUE
WHERE s.last_sold IS NULL OR s.last_sold <= DATE '2024-11-01'
