SELECT inv_pk, inv_cpk, inv_sto_fk, inv_scancode, sil_lastsold,
       CASE WHEN sil_lastsold >= TIMESTAMP '2025-11-01 00:00:00' THEN 'future' ELSE 'too_old' END AS kind
FROM inventory_master
WHERE sil_lastsold >= TIMESTAMP '2025-11-01 00:00:00' OR sil_lastsold < TIMESTAMP '2000-01-01 00:00:00'
