SELECT inv_sto_fk, CAST(date_trunc('month', CAST(sil_lastsold AS DATE)) AS DATE) AS sale_month,
       count(*) AS n_rows, count(DISTINCT (inv_pk, inv_cpk)) AS n_items
FROM inventory_master GROUP BY ALL
