-- uses: item_report
SELECT scan_code, any_value(upc) AS upc, CAST(count(*) AS INTEGER) AS n_priced, min(retail) AS min_retail,
       max(retail) AS max_retail, max(retail) - min(retail) AS spread, arg_min(store, (retail, ord)) AS cheapest_store
FROM (
    SELECT scan_code, upc, 'ab' AS store, 1 AS ord, ab_retail AS retail FROM item_report
    UNION ALL SELECT scan_code, upc, 'vic', 2, vic_retail FROM item_report
    UNION ALL SELECT scan_code, upc, 'ptc', 3, ptc_retail FROM item_report
) WHERE retail IS NOT NULL
GROUP BY scan_code HAVING count(DISTINCT retail) >= 2
