SELECT inv_pk, inv_cpk,
       max(CASE WHEN CAST(sil_lastsold AS DATE) > DATE '2024-11-01' AND CAST(sil_lastsold AS DATE) < DATE '2025-11-01'
                THEN CAST(sil_lastsold AS DATE) END) AS last_sold,
       count(DISTINCT CASE WHEN CAST(sil_lastsold AS DATE) > DATE '2024-11-01' AND CAST(sil_lastsold AS DATE) < DATE '2025-11-01'
                           THEN inv_sto_fk END) AS n_stores_selling,
       bool_and(coalesce(inv_discontinued = 1, false)) AS all_flagged
FROM inventory_master GROUP BY ALL
HAVING bool_or(coalesce(inv_discontinued = 1, false)) AND last_sold IS NOT NULL
