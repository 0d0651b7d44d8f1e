-- uses: store_offers_long
WITH priced AS (
    SELECT inv_pk, inv_cpk, inv_sto_fk, CAST(retail AS DOUBLE) AS r,
           count(*) OVER (PARTITION BY inv_pk, inv_cpk) AS n, avg(CAST(retail AS DOUBLE)) OVER (PARTITION BY inv_pk, inv_cpk) AS mean_r
    FROM store_offers_long WHERE retail > 0
)
SELECT inv_sto_fk, count(*) AS n_items, avg(r / mean_r) AS price_index FROM priced WHERE n >= 2 GROUP BY ALL
