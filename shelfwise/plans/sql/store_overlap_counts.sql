WITH carried AS (SELECT DISTINCT inv_sto_fk AS sto, inv_pk, inv_cpk FROM inventory_master),
     counts AS (SELECT sto, count(*) AS n FROM carried GROUP BY sto)
SELECT a.sto AS store_a, b.sto AS store_b, a.n AS n_a, b.n AS n_b,
       (SELECT count(*) FROM carried x JOIN carried y ON x.inv_pk = y.inv_pk AND x.inv_cpk = y.inv_cpk
        WHERE x.sto = a.sto AND y.sto = b.sto) AS n_both
FROM counts a JOIN counts b ON a.sto < b.sto
