SELECT l.ilt_pk, l.ilt_inv_fk, l.ilt_inv_cfk, l.ilt_sto_fk, l.ilt_tax_fk,
       EXISTS (SELECT 1 FROM inventory_master m WHERE m.inv_pk = l.ilt_inv_fk AND m.inv_cpk = l.ilt_inv_cfk) AS item_known
FROM item_tax_links l
WHERE NOT EXISTS (SELECT 1 FROM inventory_master m
                  WHERE m.inv_pk = l.ilt_inv_fk AND m.inv_cpk = l.ilt_inv_cfk AND m.inv_sto_fk = l.ilt_sto_fk)
