-- uses: store_offers_long
SELECT inv_sto_fk, coalesce(supplier, '') AS supplier, count(*) AS n_items, count(margin) AS n_priced,
       avg(margin) AS avg_margin, count(*) FILTER (WHERE margin < 0) AS n_negative
FROM store_offers_long GROUP BY ALL
