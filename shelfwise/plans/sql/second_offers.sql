SELECT inv_pk, inv_cpk, inv_sto_fk, supplier, order_code, cost, retail, unit,
       row_number() OVER (PARTITION BY inv_pk, inv_cpk, inv_sto_fk
                          ORDER BY supplier NULLS FIRST, order_code NULLS FIRST, cost NULLS FIRST,
                                   retail NULLS FIRST, unit NULLS FIRST) = 1 AS chosen
FROM (
    SELECT DISTINCT inv_pk, inv_cpk, inv_sto_fk, ven_companyname AS supplier, ord_supplierstocknumber AS order_code,
           inv_lastcost AS cost, sib_baseprice AS retail, ord_quantityinorderunit AS unit
    FROM inventory_master
)
QUALIFY count(*) OVER (PARTITION BY inv_pk, inv_cpk, inv_sto_fk) >= 2
