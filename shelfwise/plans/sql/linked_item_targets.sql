SELECT DISTINCT n.inv_pk AS src_inv_pk, n.inv_cpk AS src_inv_cpk, n.link_code, t.inv_pk AS tgt_inv_pk, t.inv_cpk AS tgt_inv_cpk
FROM (SELECT inv_pk, inv_cpk, substr(inv_memo, 6) AS link_code FROM inventory_master WHERE starts_with(inv_memo, 'LINK ')) n
LEFT JOIN inventory_master t ON t.inv_scancode = n.link_code AND n.link_code <> ''
