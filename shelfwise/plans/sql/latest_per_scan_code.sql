SELECT coalesce(inv_scancode, '') AS scan_code, inv_pk, inv_cpk, inv_sto_fk,
       CAST(sil_lastsold AS DATE) AS last_sold,
       count(*) OVER (PARTITION BY coalesce(inv_scancode, '')) AS n_rows
FROM inventory_master
QUALIFY row_number() OVER (
    PARTITION BY coalesce(inv_scancode, '')
    ORDER BY CAST(sil_lastsold AS DATE) DESC NULLS LAST, inv_pk, inv_cpk, inv_sto_fk) = 1
