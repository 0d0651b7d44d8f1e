-- uses: item_report
SELECT store, tax, count(*) AS n_items FROM (
    SELECT 'ab' AS store, ab_tax AS tax FROM item_report
    UNION ALL SELECT 'vic', vic_tax FROM item_report
    UNION ALL SELECT 'ptc', ptc_tax FROM item_report
) GROUP BY ALL
