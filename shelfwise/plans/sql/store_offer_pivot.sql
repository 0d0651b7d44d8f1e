-- uses: store_offers_long
SELECT k.inv_pk, k.inv_cpk,
       a.supplier AS ab_supplier, a.order_code AS ab_order_code, a.cost AS ab_cost, a.retail AS ab_retail,
       a.unit AS ab_unit, coalesce(a.n_offers, 0) AS offers_ab,
       v.supplier AS vic_supplier, v.order_code AS vic_order_code, v.cost AS vic_cost, v.retail AS vic_retail,
       v.unit AS vic_unit, coalesce(v.n_offers, 0) AS offers_vic,
       p.supplier AS ptc_supplier, p.order_code AS ptc_order_code, p.cost AS ptc_cost, p.retail AS ptc_retail,
       p.unit AS ptc_unit, coalesce(p.n_offers, 0) AS offers_ptc
FROM (SELECT DISTINCT inv_pk, inv_cpk FROM inventory_master) k
LEFT JOIN store_offers_long a ON a.inv_pk = k.inv_pk AND a.inv_cpk = k.inv_cpk AND a.inv_sto_fk = 12
LEFT JOIN store_offers_long v ON v.inv_pk = k.inv_pk AND v.inv_cpk = k.inv_cpk AND v.inv_sto_fk = 9
LEFT JOIN store_offers_long p ON p.inv_pk = k.inv_pk AND p.inv_cpk = k.inv_cpk AND p.inv_sto_fk = 6
