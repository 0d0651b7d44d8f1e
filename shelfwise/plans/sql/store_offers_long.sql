SELECT o.inv_pk, o.inv_cpk, o.inv_sto_fk, s.sto_prefix, o.supplier, o.order_code, o.cost, o.retail, o.unit,
       CAST(o.retail - o.cost AS DOUBLE) / CAST(nullif(o.retail, 0) AS DOUBLE) AS margin, o.n_offers
FROM (
    SELECT inv_pk, inv_cpk, inv_sto_fk, ven_companyname AS supplier, ord_supplierstocknumber AS order_code,
           inv_lastcost AS cost, sib_baseprice AS retail, ord_quantityinorderunit AS unit,
           count(*) OVER (PARTITION BY inv_pk, inv_cpk, inv_sto_fk) AS n_offers
    FROM (SELECT DISTINCT inv_pk, inv_cpk, inv_sto_fk, ven_companyname, ord_supplierstocknumber, inv_lastcost,
                          sib_baseprice, ord_quantityinorderunit FROM inventory_master)
    QUALIFY row_number() OVER (
        PARTITION BY inv_pk, inv_cpk, inv_sto_fk
        ORDER BY ven_companyname NULLS FIRST, ord_supplierstocknumber NULLS FIRST, inv_lastcost NULLS FIRST,
                 sib_baseprice NULLS FIRST, ord_quantityinorderunit NULLS FIRST) = 1
) o
LEFT JOIN stores s ON s.sto_pk = o.inv_sto_fk
